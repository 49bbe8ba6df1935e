"""Pseudonyms, Fernet tokens, documents and the events-based privacy jobs."""

from __future__ import annotations

import base64
import hashlib
import hmac
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shroud.functions.fernet import FernetKey, decrypt_token, encrypt_token, token_parts
from shroud.functions.pseudonym import pseudonym
from shroud.operators.privacy import decrypt_column, drop_identifiers, token_classes
from shroud.plans import ingest as ingest_jobs
from shroud.plans import privacy as jobs
from tests.conftest import SAMPLE_KEY, assert_same

# The public example of the Fernet specification; the key is not a secret.
SPEC_KEY = "cw_0x689RpI-jtRR7oE8h_eQsKImvJapLeSbXpwF4e4="
SPEC_TOKEN = "gAAAAAAdwJ6wAAECAwQFBgcICQoLDA0ODy021cpGVWKZ_eEwCGM4BLLF_5CV9dOPmrhuVUPgJobwOz7JcbmrR64jVmpU4IwqDA=="


def _one(spark, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema)


@pytest.mark.parametrize(
    "value,digest",
    [
        ("USER_12345", "0f54c9d59eb65b031e5a6f712d5ae475b69b9525ba414e9eea44ce3c37d35311"),
        ("Zoë", "c9cbb0ace7e03ee6e3d22eec3402b2474c17975c275c3b89705b8878a14173b1"),
        ("", "85d5c4e79bbcd70461efb23b0498a957fb0a805fe0e3f7eeafdd77fd5474e70c"),
        (None, "b765e8efc0dd6633b1702f057a8729bb4651dc40f92d01a10e32f428ac1f778c"),
    ],
)
def test_pseudonym_cases(spark, value, digest):
    assert _one(spark, value).select(pseudonym("v")).first()[0] == digest
    assert digest == hashlib.sha256(((value if value is not None else "None") + "default_salt").encode()).hexdigest()


def test_pseudonym_keeps_null_on_request(spark):
    assert _one(spark, None).select(pseudonym("v", null_as=None)).first()[0] is None


def test_spec_token_reproduced_and_decrypted(spark):
    key = FernetKey.from_text(SPEC_KEY)
    token = _one(spark, "hello").select(encrypt_token("v", key, 499162800, "000102030405060708090a0b0c0d0e0f")).first()[0]
    assert token == SPEC_TOKEN
    out = decrypt_column(_one(spark, SPEC_TOKEN), "v", key).first()
    assert (out.plaintext, out.status) == ("hello", "ok")


def test_tampered_tokens_rejected(spark):
    key = FernetKey.from_text(SPEC_KEY)
    raw = bytearray(base64.urlsafe_b64decode(SPEC_TOKEN))
    raw[30] ^= 1
    # Tokens altered for this test: a flipped byte, a cut, a stray character, plain text.
    bad = [base64.urlsafe_b64encode(bytes(raw)).decode(), SPEC_TOKEN[:-4], SPEC_TOKEN[:1] + "*" + SPEC_TOKEN[1:], "hello"]
    other = FernetKey.from_text(base64.urlsafe_b64encode(b"\x01" * 32).decode())
    df = spark.createDataFrame([(t,) for t in bad] + [(None,)], "v string")
    statuses = [r.status for r in decrypt_column(df, "v", key).collect()]
    assert statuses == ["invalid"] * 4 + ["null"]
    assert decrypt_column(_one(spark, SPEC_TOKEN), "v", other).first().status == "invalid"


def test_random_tokens_roundtrip_and_differ(spark):
    key = FernetKey.from_text(SAMPLE_KEY)
    texts = ["same", "same", "Zoë ünïcödé " * 40, ""]
    df = spark.createDataFrame([(t,) for t in texts], "v string").select("v", encrypt_token("v", key).alias("t"))
    rows = decrypt_column(df, "t", key).collect()
    assert [r.plaintext for r in rows] == texts
    assert rows[0].t != rows[1].t
    for r in rows:
        b = len(r.v.encode())
        assert len(r.t) == 4 * -(-(57 + 16 * (b // 16 + 1)) // 3)
        raw = base64.urlsafe_b64decode(r.t)
        assert hmac.compare_digest(hmac.new(key.signing, raw[:-32], hashlib.sha256).digest(), raw[-32:])


def test_token_classes(spark):
    key = FernetKey.from_text(SPEC_KEY)
    raw = bytearray(base64.urlsafe_b64decode(SPEC_TOKEN))
    raw[-1] ^= 1
    values = [None, "user_1@example.com", "not a token", SPEC_TOKEN, base64.urlsafe_b64encode(bytes(raw)).decode()]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r.token_class for r in token_classes(df, "v", key).collect()] == [
        "null", "plaintext", "not_token", "ok", "undecryptable"
    ]


def test_drop_identifiers_checks_names(spark):
    with pytest.raises(ValueError):
        drop_identifiers(_one(spark, "x"), ["user_idd"])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_events_jobs_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(jobs.secure_documents(spark, folder), folder, jobs.SECURE_DOCUMENTS_SQL)
    assert_same(jobs.pseudonymize_customers(spark, folder), folder, jobs.PSEUDONYMIZE_CUSTOMERS_SQL)
    assert_same(ingest_jobs.transactions_from_events(spark, folder), folder, ingest_jobs.TRANSACTIONS_FROM_EVENTS_SQL)


def test_messages_parse_back(spark, odd):
    tx = {tuple(r) for r in ingest_jobs.transactions_from_events(spark, odd).collect()}
    msgs = ingest_jobs.to_messages(spark, odd).collect()
    back = set()
    for m in msgs:
        obj = json.loads(bytes(m.value).decode())
        assert list(obj) == ["transaction_id", "user_id", "email", "amount", "currency", "timestamp", "meta"]
        assert (None if m.key is None else bytes(m.key).decode()) == obj["user_id"]
        back.add(tuple(obj.values()))
    assert back == tx


def test_pseudonymized_messages_hide_raw_ids(spark, odd):
    raw = {str(r.user_id) for r in spark.read.parquet(f"{odd}/events.parquet").select("user_id").collect()}
    for m in jobs.publish_pseudonymized_messages(spark, odd).collect():
        obj = json.loads(bytes(m.value).decode())
        assert set(obj) == {"transaction_id", "anonymized_id", "amount", "currency", "timestamp", "meta"}
        assert bytes(m.key).decode() == obj["anonymized_id"]
        assert "@" not in bytes(m.value).decode()
        assert obj["anonymized_id"] not in raw


def test_encrypted_messages_decrypt(spark, sf0001):
    key = FernetKey.from_text(SAMPLE_KEY)
    msgs = jobs.publish_encrypted_messages(spark, sf0001)
    parsed = msgs.select(F.from_json(F.col("value").cast("string"), "user_id string, email_enc string").alias("m")).select("m.*")
    out = decrypt_column(parsed, "email_enc", key, out="email").collect()
    for r in out:
        if r.user_id is None:
            assert r.status == "null"
        else:
            assert r.email == f"user_{r.user_id}@example.com"


def test_encrypted_lines_only_add_files(spark, sf0001, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    # A file already in the folder, made up for this test; it must stay untouched.
    existing = landing / "old.jsonl"
    existing.write_text('{"transaction_id": "x"}\n')
    lines = jobs.publish_encrypted_lines(spark, sf0001, landing=str(landing))
    assert existing.read_text() == '{"transaction_id": "x"}\n'
    assert lines.count() == spark.read.parquet(f"{sf0001}/events.parquet").count()


def test_decrypt_parts_are_columns(spark):
    key = FernetKey.from_text(SPEC_KEY)
    row = _one(spark, SPEC_TOKEN).select(decrypt_token(token_parts("v"), key).alias("d")).first().d
    assert row.authentic and row.padding_ok and row.plaintext == "hello"


def _accepted_payloads(spark, folder):
    from tests.test_ingest import brute_parse

    out = []
    for m in spark.read.parquet(f"{folder}/txn_messages.parquet").collect():
        text = None if m.value is None else bytes(m.value).decode("utf-8", "replace")
        fields, reason = brute_parse(text)
        if reason == "accepted":
            out.append((m, fields))
    return out


def _token_state(token, key):
    """Brute-force token check with the standard library: shape, then the HMAC tag."""
    if token is None:
        return "null"
    if "@" in token:
        return "plaintext"
    try:
        if len(token) % 4 or not token or any(c not in "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_=" for c in token):
            return "not_token"
        raw = base64.urlsafe_b64decode(token)
    except ValueError:
        return "not_token"
    if len(raw) < 73 or (len(raw) - 57) % 16 or raw[0] != 0x80:
        return "not_token"
    if not hmac.compare_digest(hmac.new(key.signing, raw[:-32], hashlib.sha256).digest(), raw[-32:]):
        return "undecryptable"
    return "ok"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_decrypt_emails_and_audit_match_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    key = FernetKey.from_text(SAMPLE_KEY)
    accepted = _accepted_payloads(spark, folder)
    got = {(r.partition, r.offset): r for r in jobs.decrypt_emails(spark, folder).collect()}
    assert len(got) == len(accepted)
    states = Counter()
    for m, fields in accepted:
        state = _token_state(fields["email_enc"], key)
        states[state] += 1
        row = got[(m.partition, m.offset)]
        expected = {"null": "null", "ok": "ok"}.get(state, "invalid")
        assert row.status == expected, (fields["email_enc"], row.status)
        if expected == "ok":
            assert "@" in row.email
    audit = {r.source: r for r in jobs.encryption_audit(spark, folder).collect()}["txn_messages"]
    assert (audit.rows, audit.null_values, audit.plaintext, audit.not_token, audit.undecryptable) == (
        len(accepted), states["null"], states["plaintext"], states["not_token"], states["undecryptable"]
    )


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_self_check_and_key_leaks_match_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    key = FernetKey.from_text(SAMPLE_KEY)
    accepted = _accepted_payloads(spark, folder)
    enc_bad = sum(_token_state(f["email_enc"], key) != "ok" for _, f in accepted)
    digests: dict = {}
    shape_bad = 0
    for _, f in accepted:
        d = hashlib.sha256(((f["user_id"] if f["user_id"] is not None else "None") + "default_salt").encode()).hexdigest()
        digests.setdefault(f["user_id"], set()).add(d)
        u = f["user_id"]
        shape_bad += bool(u is not None and len(u) >= 8 and u in d)
    checks = {r.check: (r.rows, r.violations) for r in jobs.privacy_self_check(spark, folder).collect()}
    assert checks == {
        "encryption": (len(accepted), enc_bad),
        "pseudonym_shape": (len(accepted), shape_bad),
        "determinism": (len(digests), sum(len(v) > 1 for v in digests.values())),
    }
    leaks = {r.partition: r for r in jobs.key_leak_audit(spark, folder).collect()}
    by_part = Counter()
    for m, f in accepted:
        if m.key is not None and bytes(m.key).decode("utf-8", "replace") == f["user_id"]:
            by_part[m.partition] += 1
    for part, row in leaks.items():
        assert row.key_is_user_id == by_part[part]


def test_determinism_audit_with_a_hot_user(spark):
    from shroud.operators.audits import determinism_audit

    # Made-up pairs: user "u" holds a third of the rows and, in a few of them, a second digest.
    rows = [("u", "d1" if i % 100 else "d2") for i in range(1000)] + [(f"v{i % 20}", f"e{i % 20}") for i in range(2000)]
    pairs = spark.createDataFrame(rows + [(None, "z")], "user_id string, digest string").repartition(12)
    got = [tuple(r) for r in determinism_audit(pairs).collect()]
    assert got == [("u", 2, 1000)]


def test_pseudonym_totals_match_brute_force(spark, sf001):
    import math

    best = {}
    for m, f in _accepted_payloads(spark, sf001):
        order = (m.timestamp, m.partition, m.offset)
        tid = f["transaction_id"]
        if tid not in best or order > best[tid][0]:
            best[tid] = (order, f)
    groups: dict = {}
    for _, f in best.values():
        user = f["user_id"] if f["user_id"] is not None else "None"
        key = (hashlib.sha256((user + "default_salt").encode()).hexdigest(), f["currency"])
        groups.setdefault(key, []).append(f["amount"])
    got = {(r.anonymized_id, r.currency): (r.n_transactions, r.total_amount) for r in jobs.pseudonym_totals(spark, sf001).collect()}
    assert set(got) == set(groups)
    for key, amounts in groups.items():
        present = [a for a in amounts if a is not None]
        want = math.fsum(present) if present else None
        assert got[key][0] == len(amounts)
        assert got[key][1] == (pytest.approx(want, rel=1e-15) if want is not None else None)


def test_token_age_audit_matches_brute_force(spark, sf001):
    import datetime
    import struct

    key = FernetKey.from_text(SAMPLE_KEY)
    accepted = _accepted_payloads(spark, sf001)
    formed = ok = 0
    times = []
    for _, f in accepted:
        state = _token_state(f["email_enc"], key)
        if state in ("ok", "undecryptable"):
            formed += 1
        if state == "ok":
            ok += 1
            raw = base64.urlsafe_b64decode(f["email_enc"])
            times.append(struct.unpack(">Q", raw[1:9])[0])
    row = {r.source: r for r in jobs.token_age_audit(spark, sf001).collect()}["txn_messages"]
    assert (row.tokens, row.verified, row.unverified) == (formed, ok, formed - ok)
    utc = datetime.timezone.utc
    assert row.oldest_at.replace(tzinfo=None) == datetime.datetime.fromtimestamp(min(times), utc).replace(tzinfo=None)
    assert row.newest_at.replace(tzinfo=None) == datetime.datetime.fromtimestamp(max(times), utc).replace(tzinfo=None)


def test_secrets_redacted_from_plans(spark):
    from shroud.session import RECOMMENDED_CONF

    key = FernetKey.from_text(SPEC_KEY)
    df = _one(spark, "x").select(pseudonym("v", "a-long-made-up-salt"), encrypt_token("v", key))
    name = "spark.sql.redaction.string.regex"
    before = spark.conf.get(name, None)
    spark.conf.set(name, RECOMMENDED_CONF[name])
    try:
        plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "extended")
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
    assert "a-long-made-up-salt".encode().hex().upper() not in plan.upper()
    assert key.encryption.hex().upper() not in plan.upper()


def test_published_messages_are_sent_and_returned_alike(spark, sf0001):
    sent = []
    out = jobs.publish_encrypted_messages(spark, sf0001, SAMPLE_KEY, send=lambda m: sent.extend(m.collect()))
    assert len(sent) == spark.read.parquet(f"{sf0001}/events.parquet").count()
    assert sorted(map(repr, sent)) == sorted(map(repr, out.collect()))


def test_a_failed_send_fails_the_job(spark, sf0001):
    def refuse(messages):
        raise ConnectionError("no broker")

    with pytest.raises(ConnectionError):
        jobs.publish_pseudonymized_messages(spark, sf0001, send=refuse)


def test_encrypted_customer_names_decrypt(spark, sf0001):
    secured = jobs.encrypt_customer_fields(spark, sf0001, SAMPLE_KEY)
    assert "c_name" not in secured.columns
    key = FernetKey.from_text(SAMPLE_KEY)
    plain = decrypt_column(secured, "c_name_enc", key, out="name", status="status")
    source = spark.read.parquet(f"{sf0001}/customer.parquet").select("c_custkey", "c_name")
    assert sorted(map(tuple, plain.select("c_custkey", "name").collect())) == sorted(map(tuple, source.collect()))


def test_a_token_is_decrypted_once(spark):
    # A key made up for the test.
    key = FernetKey(b"made-up signing!", b"made-up cipher!!")
    assert str(decrypt_token(F.col("parts"), key)).count("try_aes_decrypt") == 1
