"""Recovery, erasure, key rotation and repairs, against plain loops over the rows."""

from __future__ import annotations

import base64
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from shroud.functions.fernet import FernetKey
from shroud.operators.embed import HashingEncoder
from shroud.operators.privacy import decrypt_column
from shroud.operators.recovery import recover_lines, split_objects
from shroud.plans import ingest as ingest_jobs
from shroud.plans import upkeep
from shroud.schemas import TRANSACTION_FIELDS
from shroud.sources.versions import CheckFailed, VersionedTable
from tests.conftest import SAMPLE_KEY
from tests.test_ingest import brute_parse

# A key made up for the tests.
NEW_KEY = base64.urlsafe_b64encode(b"a made-up key of thirty-two byte").decode()


def line_payload(value):
    return value.removeprefix("﻿").removesuffix("\r")


def recovered_by_hand(lines):
    """``{(file, line, part): fields}`` from rows of (file, line number, text), in order."""
    damaged = {(f, n): t for f, n, t in lines if t.strip() and brute_parse(t)[1] != "accepted"}
    found, used = {}, set()
    for (f, n), text in sorted(damaged.items()):
        for i, part in enumerate(split_objects(text)):
            fields, reason = brute_parse(part)
            if reason == "accepted":
                found[f, n, i + 1] = fields
        if (f, n + 1) in damaged and (f, n) not in used:
            fields, reason = brute_parse(text + damaged[f, n + 1])
            if reason == "accepted":
                found[f, n, 1] = fields
                used |= {(f, n), (f, n + 1)}
    return found


@pytest.mark.parametrize("text,parts", [
    ('{"a":"}{"}{"b":{}}', ['{"a":"}{"}', '{"b":{}}']), (' {"a":1.10} \t{} ', ['{"a":1.10}', "{}"]), ('{"a":1}', []),
    ('{"a":1}{"b"', []), ('{"a":NaN}{}', []), ("{}[]", []), ("", []), ("{}" + "[" * 5000, []), ('{"a":' + "9" * 9000 + "}{}", ['{"a":' + "9" * 9000 + "}", "{}"]),
])
def test_objects_in_a_row_are_split(text, parts):
    assert split_objects(text) == parts


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_damaged_lines_match_a_plain_loop(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    rows = spark.read.parquet(f"{folder}/txn_lines.parquet").collect()
    want = recovered_by_hand([(r.file_path, r.line_no, line_payload(r.value)) for r in rows])
    recovered = upkeep.recover_damaged_lines(spark, folder, str(tmp_path))
    got = {(r.file_path, r.line_no, r.part_no): {c: r[c] for c in TRANSACTION_FIELDS} for r in recovered.collect()}
    assert got == want and len(want) > 3
    assert spark.read.json(str(tmp_path / "recovered-*")).count() == len(want)


def test_torn_lines_are_used_once(spark):
    # Made-up lines: three in a row of which both neighbouring pairs would fit together.
    whole, both = '{"transaction_id":"a"}', '{"transaction_id":"b","meta":"'
    rows = [("f", 1, both), ("f", 2, '"}'), ("f", 4, both), ("f", 5, '"}'), ("f", 7, whole + "\n" + whole), ("g", 2, '"}')]
    chain = [("h", n, t) for n, t in [(1, '{"transaction_id":"x","note":"'), (2, '{"}'), (3, '":1,"transaction_id":"c"}')]]
    df = spark.createDataFrame(rows + chain, "file_path string, line_no long, payload string")
    got = sorted(tuple(r)[:4] for r in recover_lines(df, list(TRANSACTION_FIELDS)).collect())
    assert got == [("f", 1, 1, "b"), ("f", 4, 1, "b"), ("f", 7, 1, "a"), ("f", 7, 2, "a"), ("h", 1, 1, "x")]


def user_rows(spark, folder):
    """(table, row, ids it belongs to, whether the new table keeps it for others) by definition."""
    for m in spark.read.parquet(f"{folder}/txn_messages.parquet").collect():
        fields, reason = brute_parse(None if m.value is None else bytes(m.value).decode("utf-8", "replace"))
        ids = {None if m.key is None else bytes(m.key).decode("utf-8", "replace")} | ({fields["user_id"]} if reason == "accepted" else set())
        yield "txn_messages", m, ids, reason == "accepted"
    for r in spark.read.parquet(f"{folder}/txn_lines.parquet").collect():
        text = line_payload(r.value)
        fields, reason = brute_parse(text)
        yield "txn_lines", r, {fields["user_id"]} if reason == "accepted" else set(), reason == "accepted" or not text.strip()
    for r in spark.read.parquet(f"{folder}/vector_records.parquet").collect():
        yield "vector_records", r, {r.metadata.anonymized_id} if r.metadata else set(), True


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_erased_users_leave_no_rows_and_others_keep_theirs(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    rows = list(user_rows(spark, folder))
    hashed = lambda user: hashlib.sha256((user + "default_salt").encode()).hexdigest()
    known = {i for table, _, ids, _ in rows if table != "vector_records" for i in ids if i}
    users = {u for u in known if hashed(u)[0] in "01"} | {"nobody"}
    out = str(tmp_path / "new")
    report = upkeep.erase_users(spark, folder, spark.createDataFrame([(u,) for u in [*users, None]], "name string"), out)
    names = ("txn_messages", "txn_lines", "vector_records")
    counts = {hashed(u): [0, 0, 0] for u in users}
    kept = {name: [] for name in names}
    for table, row, ids, keep in rows:
        theirs = {i if table == "vector_records" else hashed(i) for i in ids if i is not None} & set(counts)
        for owner in theirs:
            counts[owner][names.index(table)] += 1
        if keep and not theirs:
            kept[table].append(repr(row))
    assert {r.anonymized_id: [r.n_messages, r.n_lines, r.n_records] for r in report.collect()} == counts
    for name in names:
        assert sorted(map(repr, spark.read.parquet(f"{out}/{name}.parquet").collect())) == sorted(kept[name])


def test_rotated_tokens_open_with_the_new_key_only(spark, odd, tmp_path):
    from shroud.operators import ingest

    rotated = upkeep.rotate_email_keys(spark, odd, SAMPLE_KEY, NEW_KEY, str(tmp_path / "out"))
    columns = ["locator", "email_enc"]
    messages = ingest.accepted(ingest_jobs.parsed_messages(spark, odd)).select(ingest.message_locator().alias("locator"), "email_enc")
    lines = ingest.accepted(ingest_jobs.parsed_lines(spark, odd)).select(ingest.line_locator().alias("locator"), "email_enc")
    before = decrypt_column(messages.union(lines), "email_enc", FernetKey.from_text(SAMPLE_KEY), "email", "state").toDF("locator", "old", "email", "state")
    after = decrypt_column(rotated, "email_enc", FernetKey.from_text(NEW_KEY), "new_email", "new_state")
    rows = after.join(before, "locator").collect()
    assert len(rows) >= rotated.count() == before.count()
    seen = set()
    for r in rows:
        want = "missing" if r.old is None else "plaintext" if "@" in r.old else "rotated" if r.state == "ok" else "unreadable"
        assert r.status == want, columns
        if want in ("plaintext", "rotated"):
            assert r.new_state == "ok" and r.new_email == (r.old if want == "plaintext" else r.email)
            seen.add(r.email_enc)
        else:
            assert r.email_enc == r.old
    assert len(seen) > 100 and {r.status for r in rows} == {"missing", "plaintext", "rotated", "unreadable"}
    old = decrypt_column(rotated.where("status IN ('plaintext', 'rotated')"), "email_enc", FernetKey.from_text(SAMPLE_KEY), "email", "state")
    assert old.where("state = 'ok'").count() == 0
    listed = spark.read.parquet(str(tmp_path / "out/unreadable"))
    assert listed.columns == ["source", "locator"] and listed.count() == rotated.where("status = 'unreadable'").count()


def test_keys_and_encoders_must_be_configured(spark, monkeypatch):
    from shroud.settings import configured_encoder, fernet_key

    monkeypatch.delenv("SHROUD_FERNET_NEW_KEY", raising=False)
    monkeypatch.delenv("SHROUD_ENCODER_MODEL", raising=False)
    with pytest.raises(ValueError, match="no Fernet key"):
        fernet_key(spark, name="new_key")
    held = spark.conf.get("spark.shroud.encoder.model")
    spark.conf.unset("spark.shroud.encoder.model")
    try:
        with pytest.raises(ValueError, match="no encoder"):
            configured_encoder(spark)
    finally:
        spark.conf.set("spark.shroud.encoder.model", held)


def test_a_repaired_collection_needs_no_second_repair(spark, sf0001, tmp_path):
    accepted = ingest_jobs.parsed_messages(spark, sf0001).where("reason = 'accepted'")
    right = upkeep.expected_records(accepted)
    table = VersionedTable(spark, str(tmp_path / "collection"))
    vector = F.array(F.lit(0.5).cast("float"), *[F.lit(0.0).cast("float")] * 383).alias("embedding")
    table.publish(upkeep.expected_records(accepted.where("offset % 5 != 0")).select("id", vector, "metadata", "document"))
    before = {r.id: r for r in table.read().collect()}
    want = {r.id: (None if r.id in before and before[r.id].metadata == r.metadata else "missing" if r.id not in before else "outdated", r.metadata)
            for r in right.collect()}
    found = upkeep.reconcile_collection(spark, sf0001, table, HashingEncoder(384))
    assert {r.id: (r.problem, r.metadata) for r in found.collect()} == {i: w for i, w in want.items() if w[0]}
    after = {r.id: r for r in table.read().collect()}
    assert {i: r.metadata for i, r in after.items()} == {i: w[1] for i, w in want.items()}
    # Records that were right keep their vectors.
    assert all(after[i].embedding[0] == 0.5 for i, w in want.items() if not w[0])
    assert upkeep.reconcile_collection(spark, sf0001, table, HashingEncoder(384)).count() == 0 and table.versions() == [1, 2]


def test_documents_embedded_anew_replace_old_vectors(spark, odd, tmp_path):
    from shroud.plans.vectors import current_collection

    table = VersionedTable(spark, str(tmp_path / "collection"))
    new = {r.id: r for r in upkeep.reembed_collection(spark, odd, HashingEncoder(32), table).collect()}
    old = {r.id: r for r in current_collection(spark, odd).collect()}
    assert set(new) == set(old) and table.versions() == [1]
    by_document = {}
    for i, row in new.items():
        assert (row.document, row.metadata) == (old[i].document, old[i].metadata)
        assert (row.embedding is None) == (not row.document) and len(row.embedding or [0] * 32) == 32
        assert by_document.setdefault(row.document, row.embedding) == row.embedding


def test_readers_stay_on_the_old_version_when_a_check_fails(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    with pytest.raises(FileNotFoundError):
        table.read()

    def refuse(written):
        raise CheckFailed(f"{written.count()} rows are too many")

    assert table.publish(spark.range(3)) == 1
    with pytest.raises(CheckFailed, match="5 rows"):
        table.publish(spark.range(5), refuse)
    assert table.read().count() == 3 and table.publish(spark.range(7)) == 3
    assert table.read().count() == 7 and table.read(1).count() == 3 and table.versions() == [1, 3]
    assert os.path.exists(tmp_path / "table/version=2") and table.read().columns == ["id"]
