"""The series catalog: categories, sub-categories and their modules with regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.sources.raw_tables import read_table

DEFAULT_MAIN = "MM-Name.Markt"
DEFAULT_SUB = "MM-Name.Großhandelspreise"
DEFAULT_REGION = "DE-LU"


def _tagged(list_name: str):
    modules = F.coalesce(F.col(f"_sub.module.{list_name}"), F.array())
    return F.transform(modules, lambda m: F.struct(F.lit(list_name).alias("list"),
                                                   m["id"].alias("id"), m["region"].alias("region")))


def module_ids(catalog: DataFrame, main: str = DEFAULT_MAIN, sub: str = DEFAULT_SUB,
               region: str = DEFAULT_REGION) -> DataFrame:
    """Module ids of one category, sub-category and region; ``default`` before ``other``.

    Names match exactly.  NULL lists count as empty, a NULL module gives nothing
    and a NULL region list never matches.  Repeated ids stay.  ``position`` is the
    place in ``default`` followed by ``other``.
    """
    mains = (catalog.select("catalog_id", F.posexplode("main").alias("main_index", "_main"))
             .where(F.col("_main.name") == F.lit(main)))
    subs = (mains.select("catalog_id", "main_index",
                         F.posexplode("_main.sub").alias("sub_index", "_sub"))
            .where((F.col("_sub.name") == F.lit(sub)) & F.col("_sub.module").isNotNull()))
    modules = subs.select("catalog_id", "main_index", "sub_index",
                          F.posexplode(F.concat(_tagged("default"), _tagged("other")))
                          .alias("position", "_m"))
    return (modules.where(F.array_contains(F.col("_m.region"), F.lit(region)))
            .select("catalog_id", F.col("main_index").cast("int"), F.col("sub_index").cast("int"),
                    F.col("position").cast("int"), F.col("_m.list").alias("list"),
                    F.col("_m.id").alias("module_id")))


def flatten_series_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wholesale-price module ids for the main area from every catalog snapshot."""
    return module_ids(read_table(spark, tables_dir, "series_catalog"))


def _tagged_sql(list_name: str) -> str:
    return (f"coalesce(list_transform(se.module.\"{list_name}\", lambda x: "
            f"{{'list': '{list_name}', 'id': x.id, 'region': x.region}}), [])")


# Reference SQL (DuckDB) for the default category, sub-category and region.
SERIES_MODULES_SQL = (
    "WITH m AS (SELECT catalog_id, main, unnest(generate_series(1, len(main))) AS mi FROM series_catalog), "
    f"m2 AS (SELECT catalog_id, mi - 1 AS main_index, main[mi] AS me FROM m WHERE main[mi].name = '{DEFAULT_MAIN}'), "
    "s AS (SELECT catalog_id, main_index, me, unnest(generate_series(1, len(me.sub))) AS si FROM m2), "
    f"s2 AS (SELECT catalog_id, main_index, si - 1 AS sub_index, me.sub[si] AS se FROM s "
    f"WHERE me.sub[si].name = '{DEFAULT_SUB}' AND me.sub[si].module IS NOT NULL), "
    f"mods AS (SELECT catalog_id, main_index, sub_index, "
    f"list_concat({_tagged_sql('default')}, {_tagged_sql('other')}) AS ms FROM s2), "
    "pos AS (SELECT *, unnest(generate_series(1, len(ms))) AS p FROM mods) "
    "SELECT catalog_id, CAST(main_index AS INTEGER) AS main_index, CAST(sub_index AS INTEGER) AS sub_index, "
    "CAST(p - 1 AS INTEGER) AS position, ms[p].list AS list, ms[p].id AS module_id FROM pos "
    f"WHERE list_contains(ms[p].region, '{DEFAULT_REGION}')")
