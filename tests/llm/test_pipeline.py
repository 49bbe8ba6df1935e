"""The stages from raw documents to packed sequences."""

from __future__ import annotations

import corpus_pipeline
from shroud.llm.storage import stored
from tests.llm.samples import documents


def test_stages_keep_clean_documents_and_remove_the_rest(spark, sf0001):
    folder = sf0001
    source = spark.read.parquet(f"{folder}/documents.parquet")
    items = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    fresh = lambda tag, n: " ".join(f"{tag}{i}" for i in range(n))
    # Made-up documents for each stage: a clean one, copies, a shared passage, a benchmark item.
    passage = "é " + fresh("shared", 70)
    texts = {
        10**6: fresh("clean", 90), 10**6 + 1: fresh("copy", 90), 10**6 + 2: fresh("copy", 90) + " more",
        # What follows the passage differs inside a character.
        10**6 + 3: fresh("one", 120) + passage + "é end", 10**6 + 4: fresh("two", 120) + passage + "è end",
        10**6 + 5: fresh("test", 200) + " " + items[0], 10**6 + 6: "too short", 10**6 + 7: None,
        10**6 + 8: fresh("twice", 90),
    }
    rows = [(i, t, "en", None, len(t or "")) for i, t in [*texts.items(), (10**6 + 8, texts[10**6 + 8])]]
    docs = source.union(spark.createDataFrame(rows, source.schema))
    result = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "test")
        assert docs.columns == source.columns
        result[name] = {r.doc_id: r for r in docs.filter("doc_id >= 1000000").collect()}
    assert set(result["quality rules"]) == set(texts) - {10**6 + 6, 10**6 + 7}
    assert 10**6 + 2 not in result["near-duplicates"] and 10**6 + 1 in result["near-duplicates"]
    last = result["benchmark passages"]
    assert last[10**6].text == texts[10**6] and last[10**6].n_chars == len(texts[10**6])
    assert last[10**6 + 8].text == texts[10**6 + 8]
    assert last[10**6 + 3].text.endswith(" end") and last[10**6 + 4].text.endswith(" end")
    assert "shared30" not in last[10**6 + 3].text + last[10**6 + 4].text and "one118" in last[10**6 + 3].text
    assert last[10**6 + 5].text.startswith(fresh("test", 200)) and items[0][:60] not in last[10**6 + 5].text
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_odd_tables_pass_all_stages(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 0


def test_passages_of_short_words_go_and_short_lines_stay(spark, sf0001):
    fresh = lambda tag: " ".join(f"{tag}{i}" for i in range(90))
    short, tiny = " ".join("abcdefghijklmnopq"[i % 17] + "rst"[i // 17] for i in range(51)), " ".join("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXY")
    line = " ".join(f"commonline{i}" for i in range(15))
    texts = [f"{fresh(tag)}\n{part}\n{fresh(tag + 'x')}" for part in (short, tiny, line) for tag in (part[-1] + "one", part[-1] + "two")]
    kept = {r.doc_id: r.text for r in corpus_pipeline.remove_repeated_passages(spark, documents(spark, texts), sf0001).collect()}
    assert [part in kept[i] for i, part in enumerate((short, short, tiny, tiny, line, line))] == [False] * 4 + [True] * 2
    assert kept[4] == texts[4] and "one88" in kept[0] and "onex1" in kept[0]


def test_columns_named_like_the_operators_own_stay(spark, sf0001):
    from pyspark.sql import functions as F

    own = ["removed", "measured", "items", "component", "copies", "_1"]
    docs = documents(spark, [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(5)])
    docs = docs.select("doc_id", "text", "lang", *[F.concat(F.lit(c), "doc_id").alias(c) for c in own])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert [tuple(r)[3:] for r in docs.orderBy("doc_id").collect()] == [tuple(f"{c}{i}" for c in own) for i in range(5)]
