"""The stages from raw documents to packed sequences, one after the other over a small corpus."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

from corpus_pipeline import STAGES
from starloom.llm.frames import store
from starloom.llm.tokens import default_tokenizer


@pytest.fixture(scope="module")
def stages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = {"raw": docs}
    for name, stage in STAGES:
        docs = found[name] = store(stage(spark, docs, sf001), name.replace(" ", "-"))
    return found


def _ids(docs):
    return [r.doc_id for r in docs.select("doc_id").collect()]


def test_filters_keep_columns_and_good_documents(spark, sf001, stages):
    raw, good, single, cut = (stages[x] for x in ("raw", "quality classifier", "near duplicates", "repeated passages"))
    for before, after in ((raw, good), (good, single), (single, cut)):
        assert after.columns == raw.columns
        assert set(_ids(after)) < set(_ids(before)) or after is cut
        assert max(Counter(_ids(after)).values()) == 1
    labels = {r.doc_id: r for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    kept = set(_ids(good))
    fine = [k in kept for k, r in labels.items() if r.quality == 1 and not r.toxic]
    poor = [k in kept for k, r in labels.items() if r.quality == 0]
    assert sum(fine) >= 0.95 * len(fine) and sum(poor) <= 0.3 * len(poor)


def test_no_exact_copy_is_left(stages):
    texts = [" ".join(r.text.lower().split()) for r in stages["near duplicates"].where("text != ''").collect()]
    assert max(Counter(x for x in texts if x).values()) == 1


def test_all_mixed_documents_are_packed_and_copies_lie_apart(stages):
    mixed, pieces = stages["source mix"], stages["packing"].collect()
    assert mixed.columns == stages["raw"].columns and max(Counter(_ids(mixed)).values()) == 2
    tokenizer = Tokenizer.from_file(default_tokenizer())
    tokens = sum(len(x.ids) + 1 for x in tokenizer.encode_batch([r.text for r in mixed.collect()], add_special_tokens=False))
    assert sum(len(r.ids) // 4 for r in pieces) == tokens
    assert set(Counter((r.sequence_id, r.doc_id) for r in pieces).values()) == {1}
