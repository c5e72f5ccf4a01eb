"""Text parsing and staging on small hand-built rows, including awkward ones."""

from pyspark.sql import functions as F

from roastery.functions.parsing import normalize_code, reads_as_number, to_number, to_whole, to_whole_year
from roastery.operators import staging
from roastery.sources.tables import COFFEE_BALANCE, SCHEMAS


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


def test_numbers_follow_the_decimal_rule(spark):
    values = ["42", " 42 ", "\t7 ", "1e3", "+5", ".5", "5.", "-3", "2020.0", "NaN", "Infinity", "1,234",
              "1d", "--", "", None, "1e999", "0x10", "12 3"]
    got = {r.s: (r.ok, r.d) for r in _one_col(spark, values).select(
        "s", reads_as_number("s").alias("ok"), to_number("s").alias("d")).collect()}
    assert got["42"] == (True, 42.0)
    assert got[" 42 "] == (True, 42.0)
    assert got["\t7 "] == (True, 7.0)
    assert got["1e3"] == (True, 1000.0)
    assert got["+5"] == (True, 5.0)
    assert got[".5"] == (True, 0.5)
    assert got["5."] == (True, 5.0)
    assert got["-3"] == (True, -3.0)
    for bad in ["NaN", "Infinity", "1,234", "1d", "--", "", "1e999", "0x10", "12 3"]:
        assert got[bad] == (False, None), bad
    assert got[None] == (False, None)


def test_years_and_whole_numbers(spark):
    df = _one_col(spark, ["2020", "2020.0", "2020.5", "abc", "0", "20l9", None, "2.9", "1234.7", "-2.9"])
    rows = {r.s: (r.y, r.w) for r in df.select("s", to_whole_year("s").alias("y"), to_whole("s").alias("w")).collect()}
    assert rows["2020"] == (2020, 2020)
    assert rows["2020.0"] == (2020, 2020)
    assert rows["2020.5"][0] is None
    assert rows["abc"] == (None, None)
    assert rows["0"] == (0, 0)
    assert rows["20l9"] == (None, None)
    assert rows["2.9"][1] == 2
    assert rows["1234.7"][1] == 1234
    assert rows["-2.9"][1] == -2


def test_codes_are_stripped_and_upper_cased(spark):
    df = _one_col(spark, [" ab12 ", "\tna ", "NA", "   ", "", None])
    got = [r.c for r in df.select(normalize_code("s").alias("c")).collect()]
    assert got == ["AB12", "NA", "NA", None, None, None]


def _balance(spark, rows):
    full = []
    for code, year, attr, value in rows:
        full.append(("0711100", "Coffee, Green", code, "Somewhere, Republic of", year, 2020, 5, 1, attr, 7,
                     "(1000 60 KG BAGS)", value))
    return spark.createDataFrame(full, SCHEMAS[COFFEE_BALANCE])


def test_stage_coffee_keeps_repeats_and_nulls_values(spark):
    raw = _balance(spark, [
        (" ab1 ", "2020", "Production", "10"),
        ("AB1", "2020", "Production", "10"),        # exact repeat stays
        ("AB1", "2020.0", "Imports", "1,234"),      # value nulled, row stays
        ("AB1", "2020", "Production ", "5"),        # trailing blank: not kept
        ("AB1", "n/a", "Exports", "3"),             # bad year: dropped
        (None, "2020", "Exports", "3"),             # missing code: dropped
        ("AB1", "2021", "Domestic Consumption", "1.5"),
    ])
    staged = sorted(staging.stage_coffee(raw).collect(), key=lambda r: (r.year, r.attribute, r.value or -1))
    assert [(r.usda_code, r.year, r.attribute, r.value, r.value_kg) for r in staged] == [
        ("AB1", 2020, "Imports", None, None),
        ("AB1", 2020, "Production", 10.0, 600000.0),
        ("AB1", 2020, "Production", 10.0, 600000.0),
        ("AB1", 2021, "Domestic Consumption", 1.5, 90000.0),
    ]
    rejected = sorted((r.reason, r.market_year) for r in staging.coffee_rejected_rows(raw).collect())
    assert rejected == [("bad value", "2020.0"), ("bad year", "n/a"), ("missing code", "2020")]


def test_population_unpivot_truncates_and_skips_text(spark):
    cols = ["country_name", "country_code", "indicator_name", "indicator_code", "y1960", "y1961", "y1962", "y1963"]
    raw = spark.createDataFrame(
        [("Aland", " aaa1 ", "Population, total", "POP.TOTAL", "2.9", "..", None, ""),
         ("World", "WLD", "Population, total", "POP.TOTAL", "1234.7", "10", "0", " ")],
        ", ".join(f"{c} string" for c in cols),
    )
    got = sorted(tuple(r) for r in staging.stage_population(raw).collect())
    assert got == [("AAA1", "Aland", 1960, 2), ("WLD", "World", 1960, 1234), ("WLD", "World", 1961, 10),
                   ("WLD", "World", 1962, 0)]
    rejected = sorted(tuple(r) for r in staging.population_rejected_cells(raw).collect())
    assert rejected == [("AAA1", 1961, ".."), ("AAA1", 1963, ""), ("WLD", 1963, " ")]


def test_registry_keeps_first_row_in_input_order(spark):
    cols = "iso2_code string, iso3_code string, onu_code string, label_en string, geo_point_2d string, " \
           "_input_file string, _input_row long"
    raw = spark.createDataFrame(
        [
            ("XA", "aaa", "004", "Old label", "1.5, 2.5", "part-0", 0),
            ("XB", "AAA", "004", "New label", "9, 9", "part-1", 0),
            ("NA", "BBB", "090", "Nambrecht", "1.5", "part-0", 1),
            (None, " ", "000", "No code", None, "part-0", 2),
            ("", "CCC", "001", "Empty iso2", "", "part-0", 3),
        ],
        cols,
    ).withColumn("is_ilo_member", F.lit("Y"))
    got = {r.iso3: r for r in staging.stage_country_codes(raw).collect()}
    assert set(got) == {"AAA", "BBB", "CCC"}
    assert got["AAA"].country_name == "Old label" and (got["AAA"].lat, got["AAA"].lon) == (1.5, 2.5)
    assert got["BBB"].iso2 == "NA" and (got["BBB"].lat, got["BBB"].lon) == (1.5, None)
    assert got["CCC"].iso2 is None and (got["CCC"].lat, got["CCC"].lon) == (None, None)
    assert got["AAA"].onu_code == "004"
    rejects = sorted((r.reason, r.label_en) for r in staging.country_registry_rejects(raw).collect())
    assert rejects == [("no iso3", "No code"), ("repeated iso3", "New label")]


def test_labels_and_points(spark):
    from roastery.functions.formatting import label_value, map_labels
    from roastery.functions.parsing import split_point

    df = spark.createDataFrame([("a", "1.5, 2.5", 7), ("b", "1.5", 8), ("z", None, 9), ("a", "x,", 10)],
                               "k string, p string, n long")
    lat, lon = split_point("p")
    name, value = label_value("rows", "n")
    got = df.select(map_labels("k", {"a": "Alpha", "b": "Beta"}).alias("m"), lat.alias("lat"), lon.alias("lon"),
                    name.alias("name"), value.alias("value")).collect()
    assert [tuple(r) for r in got] == [
        ("Alpha", 1.5, 2.5, "rows", "7"), ("Beta", 1.5, None, "rows", "8"),
        (None, None, None, "rows", "9"), ("Alpha", None, None, "rows", "10"),
    ]
