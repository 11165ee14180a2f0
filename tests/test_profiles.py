"""Profiles and label checks against brute-force computations over the tables."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tables import folder
from tenurekit.plans import billing, common, modeling, profiles
from tenurekit.sources import readers

ODD = folder("odd")


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_play_quantiles_are_observed_values_within_rank_error(spark, sf):
    logs = readers.read_raw(spark, folder(sf), "user_logs").toPandas()
    plays = np.sort((logs.num_25 + logs.num_50 + logs.num_75 + logs.num_985 + logs.num_100).dropna().to_numpy())
    n = len(plays)
    for r in profiles.approx_play_quantiles(spark, folder(sf)).collect():
        assert r.value in set(plays.tolist())
        lo = np.searchsorted(plays, r.value, side="left")
        hi = np.searchsorted(plays, r.value, side="right")
        target = r.q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("mode,fragment", [("exact", None), ("prefix", "A"), ("substring", "+/")])
def test_member_history_modes(spark, mode, fragment):
    tx = common.transactions(spark, ODD).toPandas()
    if fragment is None:
        fragment = tx.msno.dropna().iloc[0]
    got = profiles.member_history(spark, ODD, fragment, mode).toPandas()
    ids = tx.msno.fillna("")
    match = {"exact": ids == fragment, "prefix": ids.str.startswith(fragment), "substring": ids.str.contains(fragment, regex=False)}[mode]
    assert len(got) == int(match.sum())
    keys = list(zip(got.msno, got.trans_date, got.exp_date, got.is_cancel))
    assert keys == sorted(keys)


def test_member_history_rejects_unknown_mode(spark):
    with pytest.raises(ValueError):
        profiles.member_history(spark, ODD, "x", "regex")


def test_label_agreement_counts_match_a_join(spark):
    out = billing.label_agreement_job(spark, ODD).toPandas()
    derived = billing.churn_label_job(spark, ODD).toPandas().rename(columns={"is_churn": "derived"})
    train = readers.read_raw(spark, ODD, "train").toPandas()
    train = pd.DataFrame({"msno": train.msno, "supplied": train.is_churn == 1})
    ext = readers.read_raw(spark, ODD, "ext_labels").toPandas()
    text = ext.is_churn.str.strip().str.lower()
    ext = pd.DataFrame({"msno": ext.msno, "supplied": text.map({"true": True, "false": False})}).dropna()
    for source, table in (("train", train), ("ext", ext)):
        joined = derived.merge(table, on="msno")
        rows = out[out.source == source]
        assert len(rows) == 4
        for r in rows.itertuples():
            expected = int(((joined.derived == r.derived) & (joined.supplied == r.supplied)).sum())
            assert r.members == expected


def test_standardized_training_rows_have_zero_mean_unit_deviation(spark):
    z = modeling.standardize_features(spark, ODD)
    stats = z.where(F.col("split") == "train").groupBy("column_name").agg(
        F.avg("z").alias("m"), F.stddev_samp("z").alias("s"), F.count("z").alias("n")
    )
    for r in stats.collect():
        if r.n >= 2 and r.s is not None:
            assert r.m == pytest.approx(0.0, abs=1e-9)
            assert r.s == pytest.approx(1.0, rel=1e-9)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_activity_in_gaps_matches_range_join(spark, sf):
    spans = profiles.inactive_periods(spark, folder(sf)).toPandas()
    logs = common.user_logs(spark, folder(sf)).toPandas().drop_duplicates()
    logs["plays"] = logs.num_25 + logs.num_50 + logs.num_75 + logs.num_985 + logs.num_100
    by_member = {m: g for m, g in logs.groupby("msno")}
    got = {(r.msno, r.gap_start): (r.gap_end, r.log_days, r.plays) for r in profiles.activity_in_gaps(spark, folder(sf)).collect()}
    assert len(got) == len(spans)
    for s in spans.itertuples():
        g = by_member.get(s.msno)
        if g is None:
            days, plays = 0, 0
        else:
            inside = g[(g.log_date >= s.gap_start) & (g.log_date <= s.gap_end)]
            days, plays = inside.log_date.nunique(), int(inside.plays.sum())
        assert got[(s.msno, s.gap_start)] == (s.gap_end, days, plays)
