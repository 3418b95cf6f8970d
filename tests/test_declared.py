"""Files loaded by a declared schema: misfits, missing and undeclared columns."""

from __future__ import annotations

from matchmart.sources import declared


def test_departures_are_counted_and_rows_stay(spark, scratch):
    # Made-up delivery: columns in another order, one missing, one undeclared, some fields that do not fit.
    with open(f"{scratch}/stats_raw.csv", "w", encoding="utf-8-sig") as file:
        file.write('note,b,a,Extra\n"x, ""y""",1.5,7,1\nNA,many,7.0,1\n,,-3,\n" z",nan,99999999999999999999,1\n')
    table = declared.open_declared(spark, scratch, {"stats": "a bigint, b double, note string, gone string"})["stats"]
    assert [tuple(r) for r in table.load().collect()] == [
        (7, 1.5, 'x, "y"', None), (None, None, None, None), (-3, None, None, None), (None, None, " z", None)]
    assert [tuple(r) for r in table.report().collect()] == [
        ("stats", "a", "bigint", True, 2, 2), ("stats", "b", "double", True, 1, 1),
        ("stats", "note", "string", True, 2, 0), ("stats", "gone", "string", False, 0, 0),
        ("stats", "Extra", None, True, 0, 0)]
    assert [r["b"] for r in table.misfits("b").collect()] == ["many"]
