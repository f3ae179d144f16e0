"""The whole pipeline on small made-up tables, with extra columns named like those that its stages use."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest

EXTRA = ("of", "key", "copy", "copies", "shared", "text_sha256", "row", "size", "id")


@pytest.mark.parametrize("rows", [0, 120])
def test_stages_keep_extra_columns(spark, scratch, rows):
    draw = random.Random(1)
    words = [f"word{i}" for i in range(300)]
    texts = [" ".join(draw.choices(words, k=30) + (["vile", "scum"] * 4 if i % 5 == 0 else [])) for i in range(rows)]
    texts += [t.upper() for t in texts[:20]] + [f"{t} end" for t in texts[20:40] for _ in range(2)] + [None, "", None][:rows]
    table = [(i, t, "en", f"s{i % 3}", *(f"{name}{i}" for name in EXTRA)) for i, t in enumerate(texts)]
    columns = "doc_id bigint, text string, lang string, source string, " + ", ".join(f"`{name}` string" for name in EXTRA)
    docs = spark.createDataFrame(table, columns)
    labels = [(i, 1, int(i % 5 == 0)) for i in range(rows)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    before = {r.doc_id: r for r in docs.collect()}
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, kept, scratch), name.replace(" ", "-"))
        assert kept.columns == docs.columns
        assert all(r == before[r.doc_id] for r in kept.collect())
        assert bool(kept.count()) == bool(rows)
    last = corpus_pipeline.tokenise(spark, kept, scratch)
    assert last.count() == kept.count() and all(len(r.tokens) == r.n_tokens for r in last.collect())
