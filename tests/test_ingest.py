"""Payload validation against a plain-Python validator of the same rules, and feed staging."""

import json

import pyarrow.parquet as pq
import pytest

from marquee.plans import ingest
from marquee.schemas import STAGING_COLUMNS
from marquee.sources.payloads import checked_records, parse_responses, response_records
from marquee.sources.tables import read_table

INTEGER_LEAVES = [("releaseDate", "year"), ("releaseDate", "month"), ("releaseDate", "day"), ("runtime", "seconds"),
                  ("ratingsSummary", "voteCount")]
NUMBER_LEAVES = [("ratingsSummary", "aggregateRating"), ("productionBudget", "budget", "amount"),
                 ("worldwideGross", "total", "amount")]
STRING_LEAVES = [("titleText", "text"), ("titleType", "id"), ("titleType", "text"), ("certificate", "rating"),
                 ("releaseDate", "country", "id"), ("releaseDate", "country", "text"),
                 ("productionBudget", "budget", "currency"), ("worldwideGross", "total", "currency")]


def _get(obj, path):
    for key in path:
        if not isinstance(obj, dict) or key not in obj:
            return None, False
        obj = obj[key]
    return obj, True


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def _is_number(v):
    return (isinstance(v, (int, float)) and not isinstance(v, bool))


def _leaf_ok(v, kind):
    if v is None:
        return True
    return {"int": _is_int, "num": _is_number, "str": lambda x: isinstance(x, str)}[kind](v)


def _list_of_objects(v):
    return v is None or (isinstance(v, list) and all(e is None or isinstance(e, dict) for e in v))


def reason(text):
    try:
        rec = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (ValueError, TypeError):
        return "malformed"
    if not isinstance(rec, dict):
        return "malformed"
    rid = rec.get("id")
    if not isinstance(rid, str) or rid == "":
        return "missing_id"
    checks = [_leaf_ok(_get(rec, p)[0], "int") for p in INTEGER_LEAVES]
    checks += [_leaf_ok(_get(rec, p)[0], "num") for p in NUMBER_LEAVES]
    checks += [_leaf_ok(_get(rec, p)[0], "str") for p in STRING_LEAVES]
    genres, _ = _get(rec, ("genres", "genres"))
    directors = rec.get("directors")
    checks += [_list_of_objects(genres), _list_of_objects(directors)]
    if isinstance(genres, list):
        checks += [_leaf_ok(g.get("text"), "str") for g in genres[:8] if isinstance(g, dict)]
    if isinstance(directors, list):
        for d in directors:
            credits = d.get("credits") if isinstance(d, dict) else None
            checks.append(_list_of_objects(credits))
        first = directors[0] if directors and isinstance(directors[0], dict) else {}
        credits = first.get("credits") if isinstance(first.get("credits"), list) else []
        for c in credits[:2]:
            if isinstance(c, dict):
                checks.append(_leaf_ok(_get(c, ("name", "nameText", "text"))[0], "str"))
                checks.append(_leaf_ok(_get(c, ("name", "id"))[0], "str"))
    return None if all(checks) else "bad_type"


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_quarantine_reasons_match_python_validator(spark, which, request):
    tables_dir = request.getfixturevalue(which)
    rows = pq.read_table(f"{tables_dir}/feed_payloads.parquet").to_pylist()
    expected = {}
    for r in rows:
        expected.setdefault((r["batch_id"], r["src_pos"]), reason(r["payload"]))
    got = {(r.batch_id, r.src_pos): r.reason for r in ingest.quarantine_payloads(spark, tables_dir).collect()}
    want = {k: v for k, v in expected.items() if v is not None}
    assert got == want


def test_staged_payloads_hold_the_valid_records(spark, sf001, workdir):
    staged = ingest.ingest_payloads(spark, sf001, workdir)
    assert staged.columns == STAGING_COLUMNS
    rows = pq.read_table(f"{sf001}/feed_payloads.parquet").to_pylist()
    valid = {}
    for r in rows:
        if reason(r["payload"]) is None:
            valid[(r["batch_id"], r["src_pos"])] = json.loads(r["payload"])
    got = {(r.run_id, r.src_pos): r for r in staged.collect()}
    assert set(got) == set(valid)
    for key, rec in valid.items():
        row = got[key]
        assert row.id == rec["id"]
        assert row.titleText_text == _get(rec, ("titleText", "text"))[0]
        assert row.releaseDate_year == _get(rec, ("releaseDate", "year"))[0]
        genres = _get(rec, ("genres", "genres"))[0] or []
        assert row.genres_genres_0_text == (genres[0].get("text") if genres else None)


def test_feed_ingest_stages_each_position_once(spark, sf001, workdir):
    staged = ingest.ingest_feed(spark, sf001, workdir)
    feed = read_table(spark, sf001, "feed_records")
    assert staged.count() == feed.select("batch_id", "src_pos").distinct().count()
    again = ingest.ingest_feed(spark, sf001, workdir)
    assert again.count() == staged.count()


def test_responses_are_staged_as_runs(spark, sf0001, workdir):
    expected, rejected = set(), set()
    for batch_id, body in {(r.batch_id, r.body) for r in read_table(spark, sf0001, "feed_responses").collect()}:
        try:
            records = json.loads(body)
        except ValueError:
            records = None
        if isinstance(records, list):
            expected |= {(batch_id, i) for i, record in enumerate(records) if reason(json.dumps(record)) is None}
        else:
            rejected.add(batch_id)
    for _ in range(2):  # staging the same responses again adds nothing
        staged = ingest.stage_responses(spark, sf0001, workdir).select("run_id", "src_pos").collect()
        assert len(staged) == len(expected) and set(map(tuple, staged)) == expected
    log = spark.read.parquet(f"{workdir}/etl_log").where("stage = 'extract' and status = 'failed'")
    assert {r.run_id for r in log.collect()} >= rejected


def test_only_one_whole_array_is_a_response(spark):
    # Made-up bodies: an array, an empty one, an array with text after it, an object, cut-off and empty text.
    bodies = ['[{"id": "a"}, 5, null]', "[]", "[] x", '{"error": 1}', '[{"id"', "", None]
    rows = spark.createDataFrame([(str(i), body) for i, body in enumerate(bodies)], "batch_id string, body string")
    parsed = parse_responses(rows.selectExpr("*", "timestamp_ntz'2026-01-01 00:00:00' AS fetched_at"))
    sizes = {r.batch_id: r.n for r in parsed.selectExpr("batch_id", "if(records is null, null, size(records)) AS n").collect()}
    assert [sizes[str(i)] for i in range(len(bodies))] == [3, 0, None, None, None, None, None]
    checked = checked_records(response_records(parsed)).orderBy("src_pos").collect()
    assert [(r.src_pos, r.reason) for r in checked] == [(0, None), (1, "malformed"), (2, "malformed")]
