"""What the corpus queries and pipeline stages return, column by column, against plain Python.

All texts, pages and labels here are made up for the tests.
"""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest

import corpus_pipeline
from rollcall.llm import queries

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice("ka lo mi tu re so ne vi".split()) + rng.choice("ban dor fel gim hus jat".split()) + rng.choice(["", ".", ""]) for _ in range(n))


TEXTS = [(i, prose(i, 80) + (" zorgling blattface." if i % 5 == 0 else ".")) for i in range(1, 120)]
TEXTS += [(200, None), (201, ""), (202, prose(7, 20_000)), (203, TEXTS[2][1]), (204, TEXTS[2][1] + " more"), (205, prose(3, 40) + " " + prose(900, 30))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    at = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, t, None if i == 3 else "en", "site" if i % 2 else None, 0, "x", "y") for i, t in TEXTS]
    page = "<p>é</p>" * 300
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars long, toxicity string, features string"),
        "labels": ([(i, int(i % 7 > 0), int(i % 5 == 0)) for i in range(1, 120)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, prose(900, 30)), (2, None)], "item_id long, text string"),
        "pages": ([(1, "http://a", page), (9, "http://b", page), (4, None, None), (5, "http://c", "short"), (6, "http://c", "short")], "page_id long, url string, html string"),
    }
    for name, (rows, columns) in tables.items():
        spark.createDataFrame(rows, columns).write.parquet(f"{at}/{name}.parquet")
    return at


def test_token_store_query(spark, folder):
    from tokenizers import Tokenizer

    tokenizer, start, expected = Tokenizer.from_file(TOKENIZER), 0, {}
    for i, text in sorted(TEXTS):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        expected[i] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in queries.token_store(spark, folder).collect()} == expected


def test_web_archive_query(spark, folder):
    rows = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in queries.web_archive(spark, folder).collect()}
    facts = lambda text, kind, target: (len(text.encode()), hashlib.sha1(text.encode()).hexdigest(), kind, target)
    page = "<p>é</p>" * 300
    assert rows == {
        1: facts(page, "revisit", 9), 9: facts(page, "response", None), 4: facts("", "response", None),
        5: facts("short", "response", None), 6: facts("short", "response", None),
    }


def test_toxicity_query(spark, folder):
    rows = {r.doc_id: r for r in queries.toxicity(spark, folder).collect()}
    assert len(rows) == len(TEXTS)
    for i, r in rows.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5)
    assert all(rows[i].predicted == (i % 5 == 0) for i in range(1, 120)) and not rows[202].predicted


def test_pipeline_stages(spark, folder):
    docs = queries.table(spark, folder, "documents")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        left[name] = {r.doc_id for r in kept.collect()}
        assert stage(spark, docs.limit(0), folder).count() == 0, name
    every = {i for i, _ in TEXTS}
    assert every - left["toxicity"] == set(range(5, 120, 5))
    assert every - left["near_duplicates"] == {203, 204}
    assert every - left["decontamination"] == {205}
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == every
