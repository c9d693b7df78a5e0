"""Each corpus job against a plain computation, on small rows with nulls, repeats and long texts.

All texts, labels and chat turns here are made up for the tests.
"""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollcall.llm import chat_template as chat
from rollcall.llm.components import connected_components
from rollcall.llm.decontamination import find_leaks
from rollcall.llm.length_buckets import best_lengths, encode_documents, pack
from rollcall.llm.license_scan import NOTICES, license_report
from rollcall.llm.near_duplicates import drop_near_duplicates, near_duplicates
from rollcall.llm.site_quality import features, fit_quality, score_quality
from rollcall.llm.token_store import read_tokens, write_token_store
from rollcall.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from rollcall.llm.vector_groups import VISITS, _cells_of, spherical_kmeans, vector_groups
from rollcall.llm.web_archive import read_archives, resolve_revisits, write_archives

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
DOCS = "doc_id long, text string, lang string, source string, bucket string, words string"


def prose(seed, n):
    rng = random.Random(seed)
    return [rng.choice("ka lo mi tu re so ne vi".split()) + rng.choice("ban dor fel gim hus jat".split()) + str(rng.randint(0, 99)) for _ in range(n)]


def docs(spark, *texts):
    """Documents with columns whose names the jobs use themselves."""
    return spark.createDataFrame([(i, t, "en", "s", "x", "y") for i, t in texts], DOCS)


def test_tokens_come_back_by_key(spark):
    from tokenizers import Tokenizer

    texts = [(5, "The THE the, don't it's <|endoftext|> Ünï"), (2, None), (9, ""), (3, " ".join(prose(1, 30_000))), (None, "lost"), (7, "aB\x1cc d 12ab!! $%")]
    store = write_token_store(docs(spark, *texts), TOKENIZER)
    keys = spark.createDataFrame([(k,) for k in (2, 3, 5, 7, 9, 9, 11, None)], "key long")
    found = {r.key: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in read_tokens(store, keys).collect()}
    tokenizer, start, expected = Tokenizer.from_file(TOKENIZER), 0, {}
    for key, text in sorted(texts, key=lambda t: -1 if t[0] is None else t[0]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        expected[key] = (start, ids)
        start += len(ids)
    del expected[None]
    assert found == expected
    assert read_tokens(write_token_store(docs(spark), TOKENIZER), keys).count() == 0


def test_archives_store_payloads_once(spark):
    long, other = "<p>é</p>" * 200, "x" * 999
    rows = [(1, "http://a/ \r\nb", long), (4, None, long), (2, "http://c", long), (3, "u", other), (5, "u", other), (6, "u", None), (7, "u", "a\r\n\r\nb" * 300), (None, "u", long), (4, None, long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = resolve_revisits(read_archives(write_archives(pages))).collect()
    size = {None: 0} | {t: len(t.encode()) for _, _, t in rows if t}
    expected = [(k, size[t], "revisit" if t == long and k != 4 else "response", 4 if t == long and k != 4 else None) for k, _, t in rows]
    assert sorted(map(str, ((r.key, r.payload_bytes, r.record_type, r.refers_to) for r in got))) == sorted(map(str, expected))
    assert len({r.payload_digest for r in got}) == 4
    assert resolve_revisits(read_archives(write_archives(pages.limit(0)))).count() == 0


def test_leaks_in_long_documents(spark):
    item, short = prose(2, 24), prose(3, 9)
    edited = item[:10] + ["other"] + item[11:]  # 15 of 20 shingles are left
    long = prose(4, 20_000)
    texts = [
        (1, " ".join(long[:9000] + [w.upper() + "," for w in item] + long[9000:])), (2, " ".join(edited)), (3, " ".join(item[:21])),
        (4, None), (5, ""), (6, " ".join(long)), (7, "pre " + "\n".join(short)), (None, " ".join(item)), (1, " ".join(item)),
    ]
    benchmark = spark.createDataFrame([(10, " ".join(item)), (11, " ".join(short)), (12, "too short"), (13, None), (14, "..."), (None, " ".join(item))], "item_id long, text string")
    texts.append((8, "much too short; too. Short"))
    found = {(r.doc_id, r.item_id): r.found_shingles for r in find_leaks(docs(spark, *texts), benchmark).collect()}
    assert found == {(1, 10): 20, (3, 10): 17, (7, 11): 5, (8, 12): 1}
    assert find_leaks(docs(spark), benchmark).count() == 0 == find_leaks(docs(spark, *texts), benchmark.limit(0)).count()


def test_leaks_equal_those_of_a_full_comparison(spark):
    rng = random.Random(5)
    items = {i: [rng.choice("abc") for _ in range(rng.choice([1, 2, 3, 4, 5, 7, 12, 30]))] for i in range(40)}
    texts = {i: [rng.choice("abc") for _ in range(rng.randint(0, 120))] for i in range(40)}
    for i in range(30):  # most items stand in some document, with a word changed
        copy = list(items[i])
        copy[rng.randrange(len(copy))] = rng.choice("abcd")
        texts[i][rng.randint(0, len(texts[i])) : 0] = copy
    runs = lambda words, n: {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}
    expected = set()
    for item_id, item in items.items():
        wanted = runs(item, min(5, len(item)))
        for doc_id, text in texts.items():
            found = len(wanted & runs(text, min(5, len(item))))
            if 10 * found >= 8 * len(wanted):
                expected.add((doc_id, item_id, len(wanted), found))
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in items.items()], "item_id long, text string")
    leaks = find_leaks(docs(spark, *((i, " ".join(words)) for i, words in texts.items())), benchmark)
    got = [tuple(r)[:4] for r in leaks.collect()]
    assert len(got) == len(set(got)) and set(got) == expected and len(expected) > 100


def test_licenses(spark):
    apache = NOTICES[0][0].split()
    edited = " ".join(apache[:12] + ["kindly"] + apache[12:])
    texts = [(1, "MIT License, mit-license; Apache  LICENSE"), (2, edited), (3, None), (4, "the apache and the license"), (5, "gnu general public"), (1, "cc by"), (None, "cc by"), (6, NOTICES[3][0])]
    rows = license_report(docs(spark, *texts)).collect()
    got = sorted((str(r.doc_id), r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in rows)
    words = lambda t: len([w for w in "".join(c if c.isalnum() else " " for c in t).split()])
    assert got == [
        ("1", 2, 1, 0, 0, "cc-by", "cc-by"), ("1", 6, 3, 0, 4, "apache,mit", "apache,mit"), ("2", words(edited), 1, 3, 3, "apache", "apache"),
        ("3", 0, 0, None, None, "", ""), ("4", 5, 0, None, None, "", ""), ("5", 3, 0, None, None, "", ""), ("6", words(NOTICES[3][0]), 0, None, None, "", "bsd"),
        ("None", 2, 1, 0, 0, "cc-by", "cc-by"),
    ]
    assert all(0 <= r.score <= 1 and (r.score > 0) == bool(r.labels) for r in rows)


def test_site_evidence_moves_doubtful_documents(spark):
    good, poor = lambda i: " ".join(prose(i, 60)) + ".", lambda i: " ".join(f"{w}$$$" for w in prose(i, 4) * 15)
    texts = [(i, good(i) if i % 2 else poor(i)) for i in range(80)] + [(90, None), (91, "")]
    site = lambda i: None if i is None or i > 89 else "good" if i % 2 else "poor"
    base = spark.createDataFrame([(i, t, site(i), "en") for i, t in texts], "doc_id long, text string, host string, path string")
    rows = base.select("doc_id", "host", "path", features("text").alias("features"))
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(61, None)], "doc_id long, quality int")
    scored = {r.doc_id: r for r in score_quality(rows, fit_quality(rows, labels)).collect()}
    assert len(scored) == 82 and all((scored[i].quality >= 0.5) == bool(i % 2) for i in range(80))
    assert scored[1].site_quality > scored[90].site_quality > scored[0].site_quality
    unlabelled = score_quality(rows, fit_quality(rows, labels.limit(0)))
    assert unlabelled.where("quality < 0.5").count() == 0
    assert score_quality(rows.limit(0), fit_quality(rows.limit(0), labels)).count() == 0


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 8))
    vectors = [(centres[i % 30] + 0.25 * rng.normal(size=8)).astype(np.float32).tolist() for i in range(600)] + [[1.0] * 8] * 40
    odd = [None, [0.0] * 8, [float("nan")] * 8, [None] * 8, [float("inf")] + [1.0] * 7, [1.0] * 5]
    rows = [(i, v) for i, v in enumerate(vectors + odd)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_groups(spark.createDataFrame(rows + rows[:5] + [(None, vectors[0])], "vec_id long, embedding array<float>")).collect() if r.vec_id is not None}
    unit = np.array(vectors, float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    root = np.arange(len(unit))
    while (lower := np.where(linked, root, len(unit)).min(1)).tolist() != root.tolist():
        root = lower
    expected = {i: (int(linked[i].sum()) - 1, int(root[i])) for i in range(len(unit))} | {i: (0, i) for i in range(len(vectors), len(rows))}
    assert got == expected
    assert vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_toxic_sentences_are_found(spark):
    rng = random.Random(7)
    bad = ["zorgling", "blattface", "blattmouth"]
    rows = []
    for i in range(400):
        sentences = [" ".join(prose(i * 50 + k, 8)) for k in range(rng.randint(1, 12))]
        if i % 4 == 0:
            sentences[rng.randrange(len(sentences))] += " " + rng.choice(bad)
        rows.append((i, ". ".join(sentences), int(i % 4 == 0)))
    table = docs(spark, *((i, t) for i, t, _ in rows), (500, None), (501, ""), (502, ". ".join(" ".join(prose(k, 8)) for k in range(2500))))
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 5], "doc_id long, toxic int")
    scored = {r.doc_id: r for r in score_toxicity(table, fit_toxicity(table, labels)).collect()}
    right = [(scored[i].toxicity >= 0.5) == bool(y) for i, _, y in rows if i % 5 == 0]
    assert np.mean(right) >= 0.95 and len(scored) == 403
    assert all(scored[i].toxicity < 0.5 for i in (500, 501, 502))
    blamed = [any(b in s.text for b in bad) for i, _, _ in rows for s in scored[i].offending]
    assert np.mean(blamed) >= 0.95 and sum(blamed) >= 90  # of 100 planted sentences
    harmless = score_toxicity(table, fit_toxicity(table, labels.limit(0)))
    assert harmless.where("toxicity >= 0.5").count() == 0 == score_toxicity(table.limit(0), fit_toxicity(table.limit(0), labels)).count()


def test_vectors_visit_few_of_many_cells(spark, monkeypatch):
    monkeypatch.setattr("rollcall.llm.vector_groups.CELL", 20)
    rng = np.random.default_rng(8)
    base = rng.normal(size=(3000, 32))
    near = base[::3] + 0.25 * rng.normal(size=(1000, 32))
    vectors = np.concatenate([base, near])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    row, cell, _ = _cells_of(unit, spherical_kmeans(unit, 200), 0.9)
    assert np.bincount(row).max() <= VISITS < len(set(cell.tolist())) / 10
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, [1.0, 2.0]), (9001, [2.0, 4.1]), (9002, [1.0, -2.0])]
    found = {r.vec_id: r for r in vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    linked = (unit @ unit.T >= 0.9).sum(1) - 1
    mine = np.array([found[i].n_links for i in range(len(vectors))])
    assert (mine <= linked).all() and mine.sum() >= 0.9 * linked.sum() > 1000
    assert (found[9001].component_id, found[9001].n_links, found[9002].n_links) == (9000, 1, 0)


def test_a_likelier_sentence_never_lowers_the_score():
    sentences = [f"word{i}." for i in range(60)]
    scores = []
    for weight in (0.0, 0.05, 0.5, 1.0, 4.0):
        model = ToxicityModel({"word7": weight}, -3.0)
        scores.append(model.scorer(" ".join(sentences))[0])
    assert scores == sorted(scores) and scores[0] == pytest.approx(1 - (1 - 1 / (1 + np.exp(3.0))) ** 60)


@pytest.mark.parametrize("width", [4, 5])
def test_near_duplicates_match_brute_force(spark, width, monkeypatch):
    monkeypatch.setattr("rollcall.llm.near_duplicates.BLOCK_SHINGLES", 3000)  # so that groups span several blocks
    rng, base, texts = random.Random(3), prose(9, 120), []
    for i in range(120):
        words = list(base if i % 2 else prose(i % 8, 80))
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(len(words))] = f"edit{rng.randint(0, 999)}"
        texts.append((i + 10, " ".join(words)))
    texts += [(1, None), (2, ""), (3, " \n"), (4, "two words"), (5, "TWO\twords"), (6, "two"), (7, texts[0][1].upper()), (None, texts[0][1])]
    table = docs(spark, *texts)
    sets, root = {}, {}
    for i, text in texts[:-1]:
        w = (text or "").lower().split()
        sets[i], root[i] = {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set(), i
    for _ in sets:
        for a in sets:
            for b in sets:
                if root[a] > root[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b]
        if all(root[root[a]] == root[a] for a in root) and not any(
            root[a] > root[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) for a in sets for b in sets
        ):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(table, width).collect() if r.doc_id is not None}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}
    kept = drop_near_duplicates(table, width)
    assert kept.columns == table.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(map(str, {*root.values(), None}))
    assert near_duplicates(table.limit(0), width).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(300, 400)] + [(7, 7), (None, 8), (9, 3), (3, 9)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 300 for i in (*range(300, 400), 500)} | {3: 3, 9: 3}


def test_batches_hold_every_token_once(spark):
    texts = [(i, " ".join(prose(i, 5 * i % 300))) for i in range(200)] + [(900, None), (901, " ".join(prose(1, 9000))), (901, "again")]
    lengths = encode_documents(docs(spark, *texts), TOKENIZER)
    packed = pack(lengths, buckets=4, context=1024, batch_tokens=8192).collect()
    total = {r.doc_id: r.n for r in lengths.groupBy("doc_id").agg(F.sum("n_tokens").alias("n")).collect()}
    assert {k: sum(r.n_tokens for r in packed if r.doc_id == k) for k in total} == total and total[900] == 1
    slots = {}
    for r in packed:
        assert r.n_tokens <= r.bucket <= 1024
        slots.setdefault((r.bucket, r.batch), []).append(r.slot)
    last = {b: max(n for c, n in slots if c == b) for b, _ in slots}
    for (bucket, batch), taken in slots.items():
        assert sorted(taken) == list(range(len(taken)))
        assert len(taken) == 8192 // bucket if batch < last[bucket] else len(taken) <= 8192 // bucket
    from tokenizers import Tokenizer

    tokenizer, found = Tokenizer.from_file(TOKENIZER), {}
    for r in sorted(packed, key=lambda r: r.first_token):
        ids = np.frombuffer(r.ids, "<u2")
        assert len(ids) == r.bucket and not ids[r.n_tokens :].any()
        found.setdefault(r.doc_id, []).extend(ids[: r.n_tokens].tolist())
    assert {k: v for k, v in found.items() if k != 901} == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t in texts if i != 901}
    assert pack(lengths.limit(0)).count() == 0


def test_bucket_lengths_are_optimal():
    from itertools import combinations

    rng = np.random.default_rng(2)
    lengths, counts = np.array([1, 3, 4, 9, 10, 17, 30]), rng.integers(1, 50, 7)
    padded = lambda bounds: sum(c * min(b for b in bounds if b >= n) for n, c in zip(lengths, counts))
    for k in range(1, 8):
        best = min(padded((*some, 30)) for some in combinations(lengths[:-1], k - 1))
        assert padded(best_lengths(lengths, counts, k)) == best


def test_chat_round_trip(spark):
    marks = ["<|end|>", "<\\|text|>", "<", "a<|", "|turn|>", "", None, "<\\\\|", "é\n\n"]
    rows = [(1, i, "assistant" if i % 2 else "user", m) for i, m in enumerate(marks * 2)] + [(2, 0, "<|end|>\n", "x" * 600_000), (2, 1, "assistant", "y<"), (2, 1, "assistant", "y<"), (None, None, None, "z")]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    parts = {}
    for r in formatted.orderBy("conv_id", "part").collect():
        parts.setdefault(r.conv_id, []).append(r)
    for conv in (1, 2, None):
        expected = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        assert list(chat.read_turns(r.text for r in parts[conv])) == expected
        learned = [chat.unescape(r.text[s.start : s.end]) for r in parts[conv] for s in r.loss]
        assert learned == [t for role, t in expected if role == "assistant"]
    assert len(parts[2]) > 1
    audit = {r.conv_id: r for r in chat.audit_formatted(formatted).collect()}
    assert audit[2].n_turns == 3 and audit[2].loss_chars == 4 and audit[1].formatted_chars == sum(len(r.text) for r in parts[1])


def test_template_language():
    render = lambda t, *m: "".join(text for text, _ in chat.compile_template(t)(list(m)))
    user = {"role": "user", "text": " Hi "}
    assert render("{% for m in messages %}{{ loop.index }}{{ m['text'] | trim | upper }}{% if loop.first and not m.role == 'user' %}a{% elif m.role != 'user' %}b{% else %}c{% endif %}{% endfor %}", user, user) == "1HIc2HIc"
    assert chat.fold_blocks(chat.parse("a{{ 'b' + 'c' }}{% if 1 == 2 %}no{% else %}d{% endif %}")) == [("text", "abcd")]
    for bad in ("{{ messages.__class__ }}", "{{ open }}", "{% for m in messages %}{{ m.text.upper }}{% endfor %}", "{{ 'a' | eval }}", "{% if 1 %}", "{{ a b }}", "{{ f() }}"):
        with pytest.raises(chat.TemplateError):
            render(bad, user)
