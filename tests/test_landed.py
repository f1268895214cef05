"""Landed CSV files written by the test: header, CRLF, quoting, repeats and a line cut short."""

from __future__ import annotations

import os

from propertylake.plans import landed

HEADER = (
    "Transaction_unique_identifier,price,Date_of_Transfer,postcode,Property_Type,Old/New,Duration,"
    "PAON,SAON,Street,Locality,Town/City,District,County,PPDCategory_Type,Record_Status - monthly_file_only"
)
# Made-up landed sales for the test; the last line of the second file is cut short.
FILE_ONE = [
    HEADER,
    'a1,250000,2020-05-01,01234,Semi-Detached,N,Freehold,007,,"Mill Lane, East",Cross,Ayton,D1,Alpha,A,A',
    'a1,250000,2020-05-01,01234,Semi-Detached,N,Freehold,007,,"Mill Lane, East",Cross,Ayton,D1,Alpha,A,A',
    "a2,,pending,00042,Detached,Y,Leasehold,12,Flat 2,\"He said \"\"hi\"\"\",,Beeton,D2,Beta,B,A",
]
FILE_TWO = [
    HEADER,
    "b1,400000,2021-07-09,55555,Terraced,N,Leasehold,5,,Low St,South,Ceeton,D3,Alpha ,A,A",
    "b2,300000,2021-08-0",
]


def write_files(folder: str) -> str:
    path = os.path.join(folder, "landed")
    os.makedirs(path)
    for name, lines in (("part-0.csv", FILE_ONE), ("part-1.csv", FILE_TWO)):
        with open(os.path.join(path, name), "w", encoding="utf-8", newline="") as handle:
            handle.write("\r\n".join(lines))
    return path


def test_read_landed_csv(spark, scratch):
    rows = sorted(tuple(r) for r in landed.read_landed_csv(spark, write_files(scratch)).collect())
    assert len(rows) == 5
    assert rows[0][:10] == ("a1", "250000", "2020-05-01", "01234", "Semi-Detached", "N", "Freehold", "007", None, "Mill Lane, East")
    assert rows[2][9] == 'He said "hi"' and rows[2][3] == "00042"
    assert rows[3][13] == "Alpha "
    assert rows[4] == ("b2", "300000", "2021-08-0") + (None,) * 13


def test_inferred_read_keeps_codes_as_text(spark, scratch):
    df = landed.read_inferred_csv(spark, write_files(scratch))
    types = dict(df.dtypes)
    assert types["postcode"] == "string" and types["PAON"] == "string"
    assert sorted(r["postcode"] for r in df.collect() if r["postcode"]) == ["00042", "01234", "01234", "55555"]


def test_clean_and_reports_from_landed_files(spark, scratch):
    path = write_files(scratch)
    clean = landed.clean_landed_files(spark, path, os.path.join(scratch, "clean"))
    by_price = sorted((r["price"], r["property_type"], r["tenure"], r["transfer_date"]) for r in clean.collect() if r["price"])
    assert [p[:3] for p in by_price] == [(250000, 2, 1), (250000, 2, 1), (300000, None, None), (400000, 3, 2)]
    yearly = [tuple(r) for r in landed.landed_yearly_report(spark, path, os.path.join(scratch, "yearly")).collect()]
    assert yearly == [(None, 1, 300000, 300000.0), (2020, 2, 500000, 250000.0), (2021, 1, 400000, 400000.0)]
    categories = {r["type"]: r["transactions"] for r in landed.landed_category_report(spark, path, os.path.join(scratch, "cat")).collect()}
    assert categories == {"Freehold": 2, "Leasehold": 2, "Old": 4, "New": 1}
    coords = spark.createDataFrame([("Alpha", 51.0, -1.0)], "county string, latitude double, longitude double")
    counties = {r["county"]: (r["position"], r["latitude"]) for r in landed.landed_county_report(spark, path, coords).collect()}
    assert counties == {"Alpha ": (1, None), "UNKNOWN": (2, None), "Alpha": (3, 51.0), "Beta": (4, None)}
