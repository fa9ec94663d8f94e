"""The daily CSV export: what is read back equals what is stored, and an export replaces the one before."""

from __future__ import annotations

import csv
import datetime as dt
import os
from decimal import Decimal

from conftest import assert_same_rows, duck

from hublake import jobs
from hublake.operators.audit_sql import DAILY_CSV_SQL
from hublake.plans.daily_export import read_daily_csv, write_daily_csv
from hublake.schemas import FACT_COLUMNS, FACT_SCHEMA
from hublake.session import local_path, scratch_folder

# Texts made up for the test.
TEXTS = ["", None, " a ", "\t", 'say "hi"', '"', '""', "a,b", "back\\slash", '\\"', "one\ntwo", "cr\rlf\r\n", "#x",
         "é日本😀", " \x85\x1c", "﻿mark", "null", "\x00", "a\x00\"b", "\n", "'"]


def _row(number: int, text: str | None, day: dt.date | None) -> tuple:
    return (f"T{number}{text or ''}", None, number, day, text, text, text, Decimal("-0.05"), None, text,
            Decimal("9999999999.99"), number % 2 == 0, dt.datetime(2026, 7, 1, 2, 3, 4, 5), text, text)


def test_every_text_survives_and_days_have_one_file(spark):
    days = [dt.date(2026, 7, 1), dt.date(2026, 7, 2), None]
    rows = [_row(i, text, days[i % 3]) for i, text in enumerate(TEXTS * 3)]
    folder = scratch_folder(spark, "export-test")
    for kept in (rows, rows, [r for r in rows if r[3] != days[0]], []):
        written = write_daily_csv(spark.createDataFrame(kept, FACT_SCHEMA), folder)
        names = {r[0]: f"shipments_{r[3].strftime('%Y_%m_%d') if r[3] else 'undated'}.csv" for r in kept}
        assert {f for f in os.listdir(local_path(written)) if f.endswith(".csv")} == set(names.values())
        got = read_daily_csv(spark, folder)
        assert got.columns == ["file_name", *FACT_COLUMNS]
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(((names[r[0]], *r) for r in kept), key=repr)


def test_files_are_plain_csv_for_other_readers(spark):
    rows = [_row(i, text, None) for i, text in enumerate(["a,b", 'say "hi"', "one\ntwo", " a "])]
    written = write_daily_csv(spark.createDataFrame(rows, FACT_SCHEMA), scratch_folder(spark, "export-test"))
    with open(f"{local_path(written)}/shipments_undated.csv", encoding="utf-8", newline="") as f:
        header, *records = csv.reader(f)
    assert header == FACT_COLUMNS
    assert sorted(r[4] for r in records) == sorted(r[4] for r in rows)


def test_export_of_the_given_tables(spark, small, odd):
    for folder in (small, odd):
        assert_same_rows(jobs.write_daily_csv(spark, folder), duck(folder), DAILY_CSV_SQL)
