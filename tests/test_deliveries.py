"""CSV deliveries and text features; files and fields are made up for the tests."""

import os
import uuid

import pytest
from tenurekit.operators.features import MEAN_COLUMNS, RATIO_COLUMNS
from tenurekit.plans import deliveries
from tenurekit.sources import delivery, readers, workspace

CSV = {
    "transactions": 'msno,payment_method_id,payment_plan_days,plan_list_price,actual_amount_paid,is_auto_renew,transaction_date,membership_expire_date,is_cancel\n'
    '"a,""b""\nc",41,30,149,149,1,20170101,20170131,0\n"",41,30,,149,1,20170101,20170229,0\n,41,30,,149,0,20170101,20170131,0\nx,many,30,149,149,1,20170101,20170131,0\nshort,41\n\n',
    "transactions_v2": "msno,payment_method_id,payment_plan_days,plan_list_price,actual_amount_paid,is_auto_renew,transaction_date,membership_expire_date,is_cancel\n",
    "members": 'msno,city,bd,gender,registered_via,registration_init_time\nm,1,20," Male ",7,20150101\nn,1,99999999999,,7,20150101\n',
    "user_logs": "msno,date,num_25,num_50,num_75,num_985,num_100,num_unq,total_secs\nm,20170101,1,2,3,4,5,6,7.5\nm,20170101,1,2,3,4,5,6,7.5\nm,20170230,1,2,3,4,5,6,-9.2E15\n",
    "train": "msno,is_churn\nm,1\n",
    "ext_labels": 'msno,is_churn\nm," True"\nn,\no,""\n',
}


@pytest.fixture(scope="module")
def delivered(spark):
    root = workspace.checkpoint_root(spark).removeprefix("file:") + f"/delivered-{uuid.uuid4().hex}"
    for name, text in CSV.items():
        os.makedirs(f"{root}/{name}")
        with open(f"{root}/{name}/1.csv", "w", newline="") as file:
            file.write(text)
    return root


def test_every_row_is_loaded_or_set_aside(spark, delivered):
    found = {tuple(r) for r in deliveries.load_csv_delivery(spark, delivered).collect()}
    assert found == {
        ("transactions", 5, 2, 3, 2),
        ("transactions_v2", 0, 0, 0, 0),
        ("members", 2, 1, 1, 0),
        ("user_logs", 3, 2, 1, 0),
        ("train", 1, 1, 0, 0),
        ("ext_labels", 3, 3, 0, 1),
    }
    tables = deliveries.loaded_folder(spark, delivered)
    assert {r.msno for r in readers.typed_transactions(spark, tables).rows.collect()} == {'a,"b"\nc', None}
    assert [r.is_churn for r in readers.read_raw(spark, tables, "ext_labels").orderBy("msno").collect()] == [" True", None, ""]
    lines = spark.read.parquet(f"{os.path.dirname(tables)}/quarantine/transactions_lines").collect()
    assert sorted(r.line.strip() for r in lines) == ["short,41", "x,many,30,149,149,1,20170101,20170131,0"]


def test_columns_out_of_order_are_refused(spark, delivered):
    os.makedirs(f"{delivered}-2/train")
    with open(f"{delivered}-2/train/1.csv", "w") as file:
        file.write("is_churn,msno\n1,m\n")
    with pytest.raises(Exception, match="header"):
        delivery.read_csv_table(spark, f"{delivered}-2/train", "train").collect()


def test_counters_with_thousands_commas(spark):
    names = ["msno", "weeks", "active_days", *MEAN_COLUMNS, *RATIO_COLUMNS]
    row = ["m", "1", "7", "1,234,567", None, "0", "12", "9,223,372,036,854,775,807", "-1,000", "3,000,000,000", "999", "0.1", None, *["1.0E-4"] * 11]
    found = deliveries.load_usage_text(spark.createDataFrame([row], ", ".join(f"{n} string" for n in names))).first()
    assert tuple(found) == ("m", 1, 7, 1234567, 0, 0, 12, 2**63 - 1, -1000, 3_000_000_000, 999, 0.1, None, *[0.0001] * 11)
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        deliveries.load_usage_text(spark.createDataFrame([["m", "1", "7", "many", *row[4:]]], ", ".join(f"{n} string" for n in names))).collect()
