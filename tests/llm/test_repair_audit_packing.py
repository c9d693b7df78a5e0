"""Conversation repair, filter audit and sequence packing against plain computations.

All texts, labels and chat turns here are made up for the tests.
"""

import hashlib
import heapq
import os
import random
import re
import zlib
from itertools import permutations

import numpy as np
import pytest

from rollcall.llm import conversation_repair as repairs
from rollcall.llm import filter_audit as audit
from rollcall.llm import sequence_packing as packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def plain_edits(codes):
    """Least cost and edits of a repair, from all paths in order of cost and letters."""
    paths, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, state = heapq.heappop(paths)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(codes) and state in ("", "a"):
            return cost, edits
        heapq.heappush(paths, (cost + 2, edits + "I", at, NEXT[state]))
        if at < len(codes):
            heapq.heappush(paths, (cost + 3, edits + "D", at + 1, state))
            code, cut = codes[at].lower(), codes[at].isupper()
            if code != "-":
                heapq.heappush(paths, (cost + 2 + cut, edits + "R", at + 1, NEXT[state]))
                if code == NEXT[state] or (state, code) == ("", "s"):
                    heapq.heappush(paths, (cost + cut, edits + "K", at + 1, code))


def test_edits_are_the_cheapest():
    rng = random.Random(4)
    for _ in range(3000):
        codes = "".join(rng.choice("suauauaSUAoO-") for _ in range(rng.randint(0, 9)))
        assert repairs.cheapest_edits(codes) == plain_edits(codes)
    assert len(repairs.cheapest_edits("uaU-" * 10_000)[1]) >= 40_000


def test_conversations_are_repaired(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi there."), (1, 2, "assistant", "Hello."), (1, 2, "assistant", "Hello."), (1, 5, "user", "And then"),
        (2, None, "tool", "x."), (2, None, None, None), (3, 0, "user", " \n"), (4, 1, "user", "A."), (4, 2, "user", "B! "), (None, 0, "assistant", "Lost?"),
        (5, 0, "user", "w " * 200_000 + "."), (5, 1, "assistant", "é."),
    ]
    got = {r.conv_id: r for r in repairs.repair_report(spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, audit string")).collect()}
    facts = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in got.items()}
    assert facts == {
        1: (2, 0, 1, 1, 1, 6, "KKKDD"), 2: (0, 1, 0, 0, 1, 6, "DD"), 3: (0, 1, 0, 0, 0, 3, "D"), 4: (0, 0, 0, 0, 1, 2, "KR"),
        None: (0, 0, 0, 0, 0, 2, "IK"), 5: (0, 0, 0, 0, 0, 0, "KK"),
    }
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert got[1].repaired_sha256 == digest("system:Be kind.", "user:Hi there.", "assistant:Hello.")
    assert got[4].repaired_sha256 == digest("user:A.", "assistant:B! ") and got[None].repaired_sha256 == digest("user:", "assistant:Lost?")
    assert got[2].repaired_sha256 == got[3].repaired_sha256 == digest("")
    assert repairs.repair_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def failures(text):
    words, capitals = re.findall(r"[^\x20\x09-\x0D]+", text), len(re.findall("[A-Z]", text))
    tests = len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 3 * len(text), bool(re.search(r"[#$%&*|]", text))
    return {letter for letter, failed in zip("ABCD", tests) if failed}


@pytest.mark.parametrize("sketch_bytes", [audit.SKETCH_BYTES, 1])
def test_filters_in_every_order(spark, monkeypatch, sketch_bytes):
    monkeypatch.setattr(audit, "SKETCH_BYTES", sketch_bytes)
    rng = random.Random(2)
    word = lambda: rng.choice(["lorem", "Ipsum", "döl", "a$", "b", "c\x1cd", " "]) + str(rng.randint(0, 400))
    texts = [" \t".join(word() for _ in range(rng.choice([3, 199, 200, 350]))) for _ in range(60)] + [None, "", " ", "long " * 100_000]
    rows = [(i, rng.choice(texts), rng.choice(["en", "de", None, ""])) for i in range(300)] + [(None, texts[0], "en"), (7, texts[0], "en"), (7, texts[0], "en"), (7, texts[1], "en")]
    labels = [(i, rng.randint(0, 1), rng.choice([0, 1, None])) for i in range(0, 300, 2)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, lang string, failed string, first int")
    found = audit.audit_orders(audit.failed_filters(docs), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    same = lambda text, i: i is not None and any(j is not None and j < i and (t or "") == text for j, t, _ in rows)
    failed = [(i, lang or "", failures(text or "") | ({"E"} if same(text or "", i) else set())) for i, text, lang in rows]
    expected = {}
    for part in {lang for _, lang, _ in failed}:
        mine = [(i, f) for i, lang, f in failed if lang == part]
        gone = {x: 0 for x in "ABCDE"}
        for order in permutations("ABCDE"):
            for step, own in enumerate(order):
                before = set(order[:step])
                removed = [i for i, f in mine if own in f and not f & before]
                gone[own] += len(removed)
                expected[part, "".join(order), step + 1] = [
                    sum(not f & {own, *before} for _, f in mine), len(removed), sum(own in f and bool(f & before) for _, f in mine),
                    sum(f == {own} for _, f in mine), len([i for i in removed if i in good]), len([i for i in removed if i in toxic]),
                ]
        for order in permutations("ABCDE"):
            for step, own in enumerate(order, 1):
                expected[part, "".join(order), step].append(gone[own])
    assert {tuple(r)[:3]: list(r)[3:] for r in found} == expected
    assert audit.audit_orders(audit.failed_filters(docs.limit(0)), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).count() == 0


def test_unique_texts_are_cleared(spark):
    digests = spark.range(20_000).selectExpr("xxhash64(id) AS digest").unionByName(spark.range(50).selectExpr("xxhash64(id) AS digest"))
    rows = 20_000 * audit.COUNTERS_PER_DOC // audit.ROW_BITS + 1
    suspects = audit.possible_repeats(digests, audit.repeat_sketch(digests, rows), rows)
    assert 100 <= suspects.count() < 400


def test_tokens_equal_the_tokenizers_library():
    from tokenizers import Tokenizer

    theirs, ours = Tokenizer.from_file(TOKENIZER), packing.ByteTokenizer(TOKENIZER)
    rng = random.Random(5)
    odd = ["", " a  b\n\n c<|endoftext|>d \t e", "ünï 日本語 \x1c\x1d a\u0085  b'll 'LL", "\r\n \r\n", "a" * 50_000, " " * 1_200_000 + "x"]
    for text in odd + ["".join(rng.choice(" \n\tab'sE1é世$. 　") for _ in range(300)) for _ in range(200)]:
        assert ours.encode(text).tolist() == theirs.encode(text, add_special_tokens=False).ids


def test_sequences_hold_every_piece_once(spark):
    from tokenizers import Tokenizer

    theirs, rng = Tokenizer.from_file(TOKENIZER), random.Random(6)
    texts = [(i, " ".join(rng.choice(["alpha", "beta", "gamma,"]) for _ in range(rng.randint(1, 90)))) for i in range(300)]
    texts += [(900, None), (901, ""), (902, "tau " * 30_000), (3, "again"), (None, "lost"), (903, "x " * 63 + "y")]
    table = spark.createDataFrame([(*t, "c") for t in texts], "doc_id long, text string, length string")
    sequences = packing.pack_sequences(table, TOKENIZER, context=128)
    pieces, expected = packing.packed_pieces(sequences).collect(), []
    for doc, text in texts:
        ids = np.array(theirs.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        start, end = 0, (len(ids) - 1) % 128 + 1
        for piece in range(-(-len(ids) // 128)):
            expected.append((doc, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            start, end = end, end + 128
    assert sorted(map(str, ((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in pieces))) == sorted(map(str, expected))
    filled = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 128 and len(filled) <= -(-sum(filled.values()) // 128) + 1
    assert packing.packed_pieces(packing.pack_sequences(table.limit(0), TOKENIZER)).count() == 0


def test_crossover_keeps_all_lengths_and_improves_on_best_fit(spark):
    rng = np.random.default_rng(1)
    lengths = rng.integers(200, 520, 600).tolist()
    fitted = packing.Bins(1000)
    fitted.best_fit(sorted(lengths, reverse=True))
    shuffled = packing.Bins(1000)
    shuffled.best_fit(lengths)
    child = packing.cross(fitted.bins, shuffled.bins, 1000, rng)
    assert sorted(x for b in child for x in b) == sorted(lengths) and max(map(sum, child)) <= 1000
    best = packing.pack_lengths(spark, lengths, 1000)
    assert sorted(x for b in best for x in b) == sorted(lengths) and len(best) < len(fitted.bins)


def test_layout_repeats_well_filled_bins(spark):
    rng = np.random.default_rng(3)
    counts = {int(n): int(c) for n, c in zip(range(1, 64), rng.integers(1, 900, 63))}
    passes, slots = packing.layout(spark, counts, 64, pool=500)
    copies = {(length, number): c for length, number, _, _, c in passes}
    assert max(number for _, number, *_ in passes) > 0
    room = {}
    for length, number, _, sequence, offset in slots:
        room[sequence] = (copies[length, number], max(room.get(sequence, (0, 0))[1], offset + length))
    placed = {n: sum(end - first for length, _, first, end, _ in passes if length == n) for n in counts}
    assert placed == counts and all(size <= 64 for _, size in room.values())
    whole = packing.Bins(64)
    whole.best_fit([n for n in sorted(counts, reverse=True) for _ in range(counts[n])])
    assert sum(c for c, _ in room.values()) <= 1.003 * len(whole.bins)
