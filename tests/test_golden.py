"""A hand-worked case: dedup, end choice, unit division, lookups with defaults.

All rows are made up for the test.  Times are 2024-01-04 at +03:00; A to G
stand for file names.
"""

from __future__ import annotations

import datetime as dt

import pytest

from flowmart import schemas
from flowmart.config import ZERO_UUID
from flowmart.operators import enrich, lookups, normalize, sessions
from flowmart.plans.mart import most_recent_closed

MSK = dt.timezone(dt.timedelta(hours=3))


def t(h, m, s=0):
    return dt.datetime(2024, 1, 4, h, m, s, tzinfo=MSK)


def iso(h, m, s="00"):
    return f"2024-01-04T{h:02d}:{m:02d}:{s}+03:00"


STAGING = [
    # idSession, idPSX, idSubscriber, start, end, duration, upTx, downTx, file, created_at
    (1, 0, 7, iso(8, 5, "00.9"), None, 300, 15, 81, "A", t(8, 10, 5)),
    (1, 0, 7, iso(8, 5, "00.9"), None, 600, 15, 7, "B", t(8, 20, 5)),
    (1, 0, 7, iso(8, 5, "00.9"), iso(8, 24), 240, 16, 8, "C", t(8, 30, 5)),
    (1, 0, 7, iso(8, 5, "00.9"), None, 300, 15, 81, "A", t(8, 40, 5)),   # redelivery of A
    (1, 3, 7, iso(8, 15), "", 300, 15, 81, "D", t(8, 20, 5)),            # same id, byte switch, open
    (2, 4, 8, iso(8, 16), iso(8, 18), 120, 100, 200, "E", t(8, 20, 5)),  # person and company
    (3, 5, 99, iso(8, 17), iso(8, 19), 120, 1, 2, "F", t(8, 20, 5)),     # unknown subscriber
    (4, 1, 9, iso(8, 18), iso(8, 19, "30"), 90, 7, 800, "G", t(8, 20, 5)),  # junk phones, null plan name
    (5, 2, 9, "31-02-2024 00:00:00", None, 1, 1, 1, "H", t(8, 20, 5)),   # rejected: impossible date
]

U7, U8, U9 = (f"00000000-0000-4000-8000-00000000000{i}" for i in (7, 8, 9))
LOADED = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def mart_parts(spark):
    stg = spark.createDataFrame(STAGING, schemas.STAGING)
    subscribers = spark.createDataFrame(
        [(U7.upper(), 7, "active", LOADED), (U8, 8, "active", LOADED), (U9, 9, " Active", LOADED),
         (U9, 9, "old", LOADED - dt.timedelta(days=1))], schemas.SUBSCRIBER)
    clients = spark.createDataFrame(
        [(U7, "C-7", "", "", 1, LOADED), (U8, "C-8", "", "", 1, LOADED), (U9, "C-9", "", "", 2, LOADED)],
        schemas.CLIENT)
    persons = spark.createDataFrame(
        [(U7, "C-7", "", "", 1, "P7", "", "", '["111","112"]', LOADED),
         (U8, "C-8", "", "", 1, "P8", "", "", '["221"]', LOADED)], schemas.PHYSICAL)
    companies = spark.createDataFrame(
        [(U8, "C-8", "", "", 1, "Org8", "", '["222"]', "", LOADED),
         (U9, "C-9", "", "", 2, "Org9", "", "junk", "", LOADED)], schemas.COMPANY)
    plans = spark.createDataFrame(
        [(0, "Base", "b", None, None, None, True, None, LOADED),
         (1, "Home", "h", None, None, None, True, None, LOADED),
         (2, None, None, None, None, None, None, None, LOADED)], schemas.PLAN)
    profiles = enrich.client_profiles(
        lookups.subscriber_lookup(subscribers), lookups.client_lookup(clients),
        lookups.person_lookup(persons), lookups.company_lookup(companies))
    return normalize.ods_normalize(stg), profiles, lookups.plan_lookup(plans)


def mart(mart_parts, mode):
    records, profiles, plans = mart_parts
    sess = sessions.session_finalize(records, mode=mode)
    rows = enrich.enrich_sessions(sess, profiles, plans).orderBy("idSession", "idPSX").collect()
    return {(r.idPSX, r.idSession): r for r in rows}


def test_invalid_time_is_rejected(mart_parts):
    assert mart_parts[0].where("idSession = 5").count() == 0


def test_golden_mart_deduplicated(mart_parts):
    m = mart(mart_parts, "deduplicated")
    assert sorted(m) == [(0, 1), (1, 4), (3, 1), (4, 2), (5, 3)]
    r = m[(0, 1)]
    assert (r.duration, r.upTx, r.downTx) == (1140, 4, 11)          # 15 div 8 + 15 div 8 + 16 div 8
    assert r.startSession == t(8, 5).astimezone(dt.timezone.utc).replace(tzinfo=None)
    assert r.endSession == t(8, 24).astimezone(dt.timezone.utc).replace(tzinfo=None)
    assert (r.idClient, r.contract, r.clientType, r.name, r.phones, r.idPlan, r.planName) == \
        (U7, "C-7", "Physical", "P7", ["111", "112"], 1, "Home")
    r = m[(3, 1)]
    assert (r.endSession, r.duration, r.upTx, r.downTx) == (None, 300, 15, 81)
    r = m[(4, 2)]
    assert (r.clientType, r.name, r.phones) == ("Physical", "Org8", ["221"])
    r = m[(5, 3)]
    assert (r.idClient, r.contract, r.email, r.clientType, r.name, r.phones, r.idPlan, r.planName) == \
        (ZERO_UUID, "", "", None, None, [], 0, "Base")
    r = m[(1, 4)]
    assert (r.upTx, r.downTx, r.clientType, r.name, r.phones, r.idPlan, r.planName, r.planDescription) == \
        (0, 100, "Company", "Org9", [], 2, "", "")


def test_golden_mart_as_delivered(mart_parts):
    m = mart(mart_parts, "as_delivered")
    r = m[(0, 1)]
    assert (r.duration, r.upTx, r.downTx) == (1440, 5, 21)
    assert r.endSession is not None
    assert m[(3, 1)].duration == 300


def test_top_k_order_and_closed_only(mart_parts):
    records, profiles, plans = mart_parts
    sess = enrich.enrich_sessions(sessions.session_finalize(records), profiles, plans)
    assert [r.idSession for r in most_recent_closed(sess, 1000).collect()] == [4, 3, 2, 1]
    assert [r.idSession for r in most_recent_closed(sess, 2).collect()] == [4, 3]


def test_later_arrival_with_earlier_end_wins(spark):
    rows = [(1, 3, 7, iso(8, 0), iso(8, 30), 10, 1, 1, "A", t(8, 40)),
            (1, 3, 7, iso(8, 0), iso(8, 20), 0, 0, 0, "B", t(8, 50)),
            (1, 3, 7, iso(8, 0), None, 5, 1, 1, "C", t(9, 0))]
    recs = normalize.ods_normalize(spark.createDataFrame(rows, schemas.STAGING))
    r = sessions.session_finalize(recs).first()
    assert r.endSession == t(8, 20).astimezone(dt.timezone.utc).replace(tzinfo=None)
    assert r.duration == 15


def test_enrichment_keeps_the_session_count(mart_parts):
    records, profiles, plans = mart_parts
    sess = sessions.session_finalize(records)
    assert enrich.enrich_sessions(sess, profiles, plans).count() == sess.count()
