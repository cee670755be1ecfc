"""Landed files before loading; all file contents are made up for the test."""

from wattline.plans.file_audit import audit_files

HEAD = "﻿Datum von;Datum bis;Netzlast [MWh] Originalauflösungen"
DATA = ["01.02.2024  00:00;01.02.2024  00:15;1,5", "01.02.2024  00:15;01.02.2024  00:30;-"]


def test_status_counts_and_copies(spark):
    files = {
        ("energy_files", "b.csv"): [HEAD, *DATA],
        ("energy_files", "a.csv"): [HEAD, *DATA],
        ("manual_energy_files", "b.csv"): [HEAD, *DATA],
        ("energy_files", "c.csv"): [HEAD, DATA[0], DATA[1] + "\r"],               # a carriage return makes a difference
        ("energy_files", "d.csv"): [HEAD + ";Netzlast (MWh) Originalauflösungen", DATA[0] + ";1"],
        ("energy_files", "e.csv"): DATA,                                            # begins with a data line
        ("energy_files", "f.csv"): [HEAD, "", "Fehler 500"],
        ("energy_files", "g.csv"): [HEAD],
    }
    rows = [(t, f, n, line) for (t, f), lines in files.items() for n, line in enumerate(lines, 1)]
    rows += [("energy_files", "h.csv", 2, DATA[0])]                                 # line 1 never arrived
    lines = spark.createDataFrame(rows, "table_name string, file_name string, line_no long, line string")
    got = {(r["table_name"][0], r["file_name"][0]): tuple(r)[2:5] + (r["copy_of"],) for r in audit_files(lines).collect()}
    assert got == {
        ("e", "a"): ("ok", 2, 0, None), ("e", "b"): ("ok", 2, 0, "a.csv"), ("m", "b"): ("ok", 2, 0, "a.csv"),
        ("e", "c"): ("ok", 2, 0, None), ("e", "d"): ("colliding_names", 1, 0, None), ("e", "e"): ("no_header", 0, 2, None),
        ("e", "f"): ("no_data", 0, 1, None), ("e", "g"): ("no_data", 0, 0, None), ("e", "h"): ("no_header", 0, 1, None)}
