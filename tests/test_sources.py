"""Reading the feed: CSV landing files bind columns by header and read every field as text."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from txnrisk.operators.clean import CANONICAL_COLUMNS, clean_transactions
from txnrisk.plans.feed import read_transaction_csv
from txnrisk.sources.storage import write_table
from txnrisk.sources.tables import read_transactions

# Made-up landing file: columns out of order, an extra column, quoted commas and quotes,
# non-ASCII letters, a padded amount, an exponent, junk and empty fields.
HEADER = ("is_fraud,amt,extra_note,trans_num,category,state,first,last,gender,city,lat,long,"
          "city_pop,job,trans_date_trans_time,street,zip,dob,merchant,merchant_id,cc_num,"
          "unix_time,merch_lat,merch_long,ingest_ts,source_file")
ROWS = [
    '"0"," 45.10 ","x","a1","grocery_store","CA","Zoë","O\'Brien","F","Ünterville","34.5",'
    '"-118.25","1200","Engineer, civil","31/01/2025 10:00","1 Main St","90001","1990-01-01",'
    '"Shop ""One""","7","11","1738317600","34.6","-118.2","2025-01-31 10:05:00","f1.csv"',
    '"1.0","1.2e3","","a2","online_retail","NY","Li","Wu","M","Town","","","","",'
    '"2025-01-31 23:10:00","","","","M","8","12","1738365000","","","2025-01-31 23:15:00","f1.csv"',
    '"","20","","a3","online_retail","NY","A","B","M","T","1","2","3","j","31/01/2025 10:00",'
    '"","","","M","8","12","1738317600","","","2025-01-31 10:05:00","f1.csv"',
    '"0","12,480.00","","a4","online_retail","NY","A","B","M","T","1","2","3","j",'
    '"31/01/2025 10:00","","","","M","8","12","1738317600","","","2025-01-31 10:05:00","f1.csv"',
    '"0","7","","a5","","NY","A","B","M","T","1","2","3","j","31/01/2025 10:00","","","","M",'
    '"8","12","1738317600","","","2025-01-31 10:05:00","f1.csv"',
]


def _landing() -> str:
    folder = tempfile.mkdtemp(prefix="txnrisk-csv-")
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as f:
        f.write(HEADER + "\n" + "\n".join(ROWS) + "\n")
    return folder


def test_csv_binds_by_header_and_keeps_text(spark):
    rows = {r.trans_num: r for r in read_transaction_csv(spark, _landing()).collect()}
    assert set(rows) == {"a1", "a2"}
    first = rows["a1"]
    assert (first.amount, first.is_fraud, first.latitude, first.city_population) == \
        (45.1, 0, 34.5, 1200)
    assert (first.first_name, first.last_name, first.city, first.job) == \
        ("Zoë", "O'Brien", "Ünterville", "Engineer, civil")
    second = rows["a2"]
    assert (second.amount, second.is_fraud, second.latitude, second.job) == (1200.0, 1, None, None)


def test_csv_and_parquet_clean_alike(spark):
    landing = _landing()
    from_csv = read_transaction_csv(spark, landing)
    parquet = write_table(read_transactions(spark, landing, "csv"),
                          tempfile.mkdtemp(prefix="txnrisk-pq-") + "/feed")
    empty_as_null = parquet.select(*[F.when(F.col(c) != "", F.col(c)).alias(c)
                                     for c in parquet.columns])
    from_parquet = clean_transactions(empty_as_null)
    assert from_csv.columns == list(CANONICAL_COLUMNS)
    assert sorted(from_csv.collect()) == sorted(from_parquet.collect())
