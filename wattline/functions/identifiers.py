"""Turn free-text header labels into column-safe identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# German umlauts and sharp s, spelled out the way column names write them.
UMLAUT_SPELLINGS = (("ä", "ae"), ("ö", "oe"), ("ü", "ue"), ("ß", "ss"),
                    ("Ä", "Ae"), ("Ö", "Oe"), ("Ü", "Ue"))

_OTHER_RUN = r"[^A-Za-z0-9]+"


def sanitize_identifier(label: Column) -> Column:
    """Column expression: spell out umlauts, collapse other characters to ``_``, trim ``_``.

    Case is kept; accented letters such as é and signs such as € count as other
    characters.  ``Netzlast inkl. Pumpspeicher [MWh] Originalauflösungen`` becomes
    ``Netzlast_inkl_Pumpspeicher_MWh_Originalaufloesungen``.
    """
    out = label
    for char, spelled in UMLAUT_SPELLINGS:
        out = F.replace(out, F.lit(char), F.lit(spelled))
    out = F.regexp_replace(out, _OTHER_RUN, "_")
    return F.regexp_replace(out, r"^_+|_+$", "")


def sanitize_labels(labels: Column) -> Column:
    """Apply :func:`sanitize_identifier` to every element of an array of labels."""
    return F.transform(labels, sanitize_identifier)
