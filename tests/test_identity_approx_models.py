"""Identity merge against a brute-force union-find, approximate aggregates against exact ones,
and the forecast and risk model against held-out data."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tallydesk.operators import approx, forecast, identity, labels, risk, satisfaction, scope
from tallydesk.sources.tables import read_help_desk
from tests import fixtures as fx


def _union_find_persons(contacts):
    parent = {c[0]: c[0] for c in contacts}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = {}
    for cid, _name, email, phone, _ in contacts:
        keys = []
        if email is not None and email.strip() != "":
            keys.append(("e", email.strip().lower()))
        if phone is not None:
            keys.append(("p", phone))
        for k in keys:
            if k in by_key:
                union(cid, by_key[k])
            else:
                by_key[k] = cid
    groups = {}
    for cid in parent:
        groups.setdefault(find(cid), []).append(cid)
    out = {}
    for members in groups.values():
        for cid in members:
            out[cid] = (min(members), len(members))
    return out


def test_contact_identity_merge_matches_union_find(spark):
    rng = random.Random(7)
    t0 = dt.datetime(2024, 1, 1)
    contacts = []
    # Made-up people: chains linked alternately by e-mail and phone, plus strays and a hot shared phone.
    for i in range(1, 301):
        email = f"p{i // 3}@mail.test" if i % 2 else None
        if i % 5 == 0:
            email = f"  P{i // 3}@MAIL.test "
        phone = f"+55{(i + 1) // 4}" if i % 3 == 0 else None
        if i % 17 == 0:
            phone = "+5500000"
        if i % 23 == 0:
            email = ""
        contacts.append((i * 1000 + rng.randint(0, 9), None, email, phone, t0))
    data = dict(fx.ROWS)
    data["contacts"] = contacts
    hd = fx.help_desk(spark, rows=data)
    got = {r["contact_id"]: (r["person_id"], r["group_size"]) for r in identity.contact_identity_merge(hd).collect()}
    assert got == _union_find_persons(contacts)


def _rank_ok(values, p, v):
    """The value occurs and its rank is within 1% of the population of p*N, plus the one rank
    that whole-number ranks may need when p*N falls between two of them."""
    n = len(values)
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    target = p * n
    slack = 0.01 * n + 1
    return v in values and lo - slack <= target + 1e-9 and hi + slack >= target - 1e-9


def test_first_response_percentiles_rank_error(spark, sf_dir):
    hd = read_help_desk(spark, sf_dir)
    detail = scope.first_response_detail(hd)
    values = sorted(r[0] for r in detail.select("first_response_seconds").collect())
    got = {r["percentile"]: r["seconds"] for r in approx.first_response_percentiles(detail).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for p, v in got.items():
        assert _rank_ok(values, p, v), (p, v)


def test_resolution_percentiles_per_agent(spark, sf_dir):
    from tallydesk.operators.service_times import resolution_events

    hd = read_help_desk(spark, sf_dir)
    pops = {}
    for r in resolution_events(hd).filter(F.col("value").isNotNull()).select("agent", "value").collect():
        pops.setdefault(r["agent"], []).append(r["value"])
    rows = approx.resolution_time_percentiles(hd).collect()
    assert {r["agent"] for r in rows} == set(pops)
    for r in rows:
        assert r["n"] == len(pops[r["agent"]])
        assert _rank_ok(sorted(pops[r["agent"]]), r["percentile"], r["seconds"])


def test_daily_distinct_contacts_within_five_percent(spark, sf_dir):
    from tallydesk.operators.scope import in_scope_conversations

    hd = read_help_desk(spark, sf_dir)
    exact = {
        r["day"]: (r["d"], r["c"])
        for r in in_scope_conversations(hd)
        .filter(F.col("contact_id").isNotNull())
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(F.count_distinct("contact_id").alias("d"), F.count(F.lit(1)).alias("c"))
        .collect()
    }
    got = approx.daily_distinct_contacts(hd).collect()
    assert len(got) == len(exact)
    for r in got:
        d, c = exact[r["day"]]
        assert r["conversations"] == c
        assert abs(r["contacts_estimate"] - d) <= 0.05 * d


def test_label_heavy_hitters_bounds(spark, sf_dir):
    hd = read_help_desk(spark, sf_dir)
    daily = labels.daily_label_counts(hd)
    totals = {r["label"]: r["n"] for r in labels.label_totals(daily).collect()}
    u = sum(totals.values())
    got = {r["label"]: r["n"] for r in labels.label_heavy_hitters(daily).collect()}
    assert {k for k, v in totals.items() if v >= 0.01 * u} <= set(got)
    assert all(totals[k] >= 0.005 * u and abs(v - totals[k]) <= 0.005 * u for k, v in got.items())


def _seasonal_conversations(weeks: int, seed: int = 3):
    """Made-up arrivals with a weekly and daily rhythm and a mild upward trend."""
    rng = random.Random(seed)
    start = dt.datetime(2024, 1, 1)  # a Monday
    rows, cid = [], 1
    for h in range(weeks * 168):
        t = start + dt.timedelta(hours=h)
        busy = 9 <= t.hour <= 18 and t.weekday() < 5
        rate = (6.0 if busy else 0.5) * (1 + 0.01 * (h // 168))
        k = sum(1 for _ in range(20) if rng.random() < rate / 20)
        for _ in range(k):
            rows.append((cid, 1, None, 2, 1, 1, t + dt.timedelta(minutes=rng.randint(0, 59)), t, "billing"))
            cid += 1
    return rows


def test_demand_forecast_beats_the_flat_mean_on_held_out_weeks(spark):
    data = dict(fx.ROWS)
    data["support_conversations"] = _seasonal_conversations(12)
    hd = fx.help_desk(spark, rows=data)
    cutoff = dt.datetime(2024, 1, 1) + dt.timedelta(weeks=10)
    fc = forecast.demand_forecast(hd, horizon_weeks=2, history_weeks=8, cutoff=cutoff)
    actual = forecast.hourly_arrivals(hd).filter(F.col("hour_start") >= F.lit(cutoff))
    joined = fc.join(actual, "hour_start", "left").select("forecast", F.coalesce("n", F.lit(0)).alias("n")).collect()
    assert len(joined) == 2 * 168
    flat = sum(r["n"] for r in joined) / len(joined)
    mae = sum(abs(r["forecast"] - r["n"]) for r in joined) / len(joined)
    mae_flat = sum(abs(flat - r["n"]) for r in joined) / len(joined)
    assert mae < 0.7 * mae_flat


def test_risk_model_finds_a_planted_signal_on_held_out_rows(spark):
    rng = random.Random(11)
    t0 = dt.datetime(2024, 3, 4, 10)
    convs, msgs, answers = [], [], []
    mid = 1
    for cid in range(1, 801):
        opened = t0 + dt.timedelta(minutes=cid * 7)
        slow = rng.random() < 0.5
        delay = dt.timedelta(hours=rng.uniform(6, 30)) if slow else dt.timedelta(minutes=rng.uniform(1, 20))
        convs.append((cid, 1, cid, 2, 1, 1, opened, opened, "billing"))
        msgs.append((mid, cid, opened, 0, cid, "Contact"))
        msgs.append((mid + 1, cid, opened + delay, 1, 2, "User"))
        mid += 2
        low = rng.random() < (0.8 if slow else 0.1)
        answers.append((cid, cid, cid, 2, rng.choice([1, 2]) if low else 5, None, opened + dt.timedelta(days=1)))
    data = dict(fx.ROWS)
    data.update(support_conversations=convs, messages=msgs, csat_survey_responses=answers, reporting_events=[])
    hd = fx.help_desk(spark, rows=data)
    feats = risk.conversation_features(hd).join(risk.survey_labels(hd), "conversation_id")
    train, test = feats.filter(F.col("conversation_id") % 4 != 0), feats.filter(F.col("conversation_id") % 4 == 0)
    model = risk.train_risk_model(train)
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(test).select("low", vector_to_array("probability")[1].alias("p")).collect()
    pos = [r["p"] for r in scored if r["low"] == 1.0]
    neg = [r["p"] for r in scored if r["low"] == 0.0]
    auc = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    assert auc > 0.75
    full = risk.csat_risk_model(hd)
    assert full.count() == 800
    assert full.filter((F.col("risk") < 0) | (F.col("risk") > 1) | F.col("risk").isNull()).count() == 0


def test_monthly_unique_customers_against_brute_force(spark):
    rng = random.Random(5)
    t0 = dt.datetime(2024, 1, 1)
    # Made-up contacts: some share an e-mail (in any case) or a phone with another record.
    contacts = []
    for i in range(1, 61):
        email = f"c{i % 20}@mail.test" if i % 3 else None
        if i % 7 == 0 and email:
            email = email.upper()
        phone = f"+55{i % 11}" if i % 4 == 0 else None
        contacts.append((i, None, email, phone, t0))
    conv = []
    for cid in range(1, 241):
        opened = t0 + dt.timedelta(days=rng.randint(0, 89), hours=rng.randint(0, 23))
        contact = rng.choice([None, 999] + list(range(1, 61)))  # 999 is not a known contact
        labels = rng.choice([None, "billing", "x"])
        conv.append((cid, 1, contact, 2, 1, 1, opened, opened, labels))
    data = dict(fx.ROWS)
    data.update(contacts=contacts, support_conversations=conv)
    hd = fx.help_desk(spark, rows=data)
    person = {cid: p for cid, (p, _) in _union_find_persons(contacts).items()}
    expected = {}
    for _cid, _inbox, contact, *_rest, opened, _upd, labels in conv:
        if contact is None or labels == "x":
            continue
        month = dt.date(opened.year, opened.month, 1)
        n, cs, ps = expected.get(month, (0, set(), set()))
        cs.add(contact)
        ps.add(person.get(contact, contact))
        expected[month] = (n + 1, cs, ps)
    want = sorted((m, n, len(cs), len(ps), len(cs) - len(ps)) for m, (n, cs, ps) in expected.items())
    got = sorted(tuple(r) for r in identity.monthly_unique_customers(hd).collect())
    assert got == want
    assert any(r[4] > 0 for r in got)


def test_long_chains_and_a_phone_that_a_third_share(spark):
    t0 = dt.datetime(2024, 1, 1)
    chain = [(k, None, f"{k // 2}@x" if k % 2 else f"\t{k // 2}@X \n", str((k + 1) // 2), t0) for k in range(1, 1001)]
    shared = [(k, None, None, "+1" if k % 3 == 0 else f"p{k}", t0) for k in range(2000, 3000)]
    data = dict(fx.ROWS, contacts=chain + shared)
    got = {r.contact_id: (r.person_id, r.group_size) for r in identity.contact_identity_merge(fx.help_desk(spark, rows=data)).collect()}
    assert got == _union_find_persons(data["contacts"]) and got[1000] == (1, 1000)


def test_steady_arrivals_give_a_steady_forecast(spark):
    t0 = dt.datetime(2024, 2, 21, 5)  # the summer-time change of New York lies in both histories
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for weeks, session in ((3, "America/New_York"), (30, "UTC")):
            spark.conf.set("spark.sql.session.timeZone", session)
            rows = [(k, 1, k, 2, 1, 1, t0 + dt.timedelta(hours=k, minutes=30), t0, "billing") for k in range(weeks * 168 + 30)]
            hd = fx.help_desk(spark, rows=dict(fx.ROWS, support_conversations=rows))
            got = forecast.demand_forecast(hd).collect()
            assert len(got) == 4 * 168 and all(abs(r.forecast - 1) < 1e-9 for r in got)
            assert min(r.hour_start for r in got) == t0 + dt.timedelta(hours=weeks * 168 + 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_rounding_just_under_a_tie_and_ratings_outside_the_scale(spark):
    days = spark.createDataFrame([(4.84, 50_001), (4.85, 49_999)], "avg_rating double, n long")
    assert satisfaction.overall_csat(days).first()["avg_rating"] == 4.84
    ratings = spark.createDataFrame([(7, 5), (5, 3), (4, 1), (3, 1)], "rating int, n long")
    row = satisfaction.csat_polarity(ratings).first()
    assert (row["positive"], row["negative"]) == (4, 1)
