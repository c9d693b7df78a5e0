"""Repairs conversations whose turns are lost, repeated, cut off or given to the wrong speaker.

A repaired conversation may open with a system turn; then user and assistant alternate, and
the assistant has the last word. The cheapest edits are a shortest path over a lattice of
rows and speakers, found by the auction algorithm: every node has a price, a path is extended
along arcs that pay exactly and contracted where the price has to rise.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.chat_template import _batches, _rows
from rollcall.llm.storage import stored

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1
#: States of the lattice: nothing yet, and after a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: Role that an inserted or renamed turn takes after each state, and the state it leads to.
NEXT = (("user", USER), ("user", USER), ("assistant", ASSISTANT), ("user", USER))
#: State that a kept turn leads to, by the state before it and the initial of its role.
KEPT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
LEGAL_PAIRS = {"su", "ua", "au"}
#: Code of a row that has to go; other rows have their role's initial, a capital if the text is cut off.
GONE = "-"
SPACES = "\x20\x09\x0A\x0B\x0C\x0D"


def _arcs(codes: str, row: int, state: int) -> list[tuple[str, int, int, int]]:
    """Edits possible before or at a row: letter, cost, next row, next state; in the order of their letters."""
    after = NEXT[state][1]
    arcs = [(INSERT, INSERT_COST, row, after)]
    if row == len(codes):
        return arcs
    code = codes[row]
    arcs.insert(0, (DELETE, DELETE_COST, row + 1, state))
    if code != GONE:
        cut = TRUNCATED_COST if code.isupper() else 0
        if (state, code.lower()) in KEPT:
            arcs.append((KEEP, cut, row + 1, KEPT[state, code.lower()]))
        arcs.append((REROLE, REROLE_COST + cut, row + 1, after))
    return arcs


def auction_prices(codes: str) -> list[list[int]]:
    """The cost from each row and state to a finished conversation, as prices of the auction.

    A row's prices start at the least of the next row, and never exceed the true cost. Rows
    are settled from the last to the first, so a path ends as soon as it meets a settled node.
    """
    prices = [[0] * 4 for _ in range(len(codes) + 1)]
    settled = {(len(codes), NOTHING), (len(codes), ASSISTANT)}
    for row in range(len(codes), -1, -1):
        if row < len(codes):
            prices[row] = [min(prices[row + 1])] * 4
        for start in range(4):
            path = [(row, start)]
            while path[-1] not in settled:
                at, state = path[-1]
                price, target = min((cost + prices[r][s], (r, s)) for _, cost, r, s in _arcs(codes, at, state))
                if prices[at][state] == price:
                    path.append(target)
                    continue
                prices[at][state] = price
                if len(path) > 1:
                    path.pop()
            settled.update(path)
        settled -= {(row + 2, s) for s in range(4)}  # out of reach of earlier rows
    return prices


@lru_cache(20_000)
def cheapest_edits(codes: str) -> tuple[int, str]:
    """The least cost of a repair and its edits, of several the first in the alphabet.

    All arcs whose cost is the difference of their prices lie on a cheapest path.
    """
    prices, row, state, edits = auction_prices(codes), 0, NOTHING, []
    while row < len(codes) or state not in (NOTHING, ASSISTANT):
        letter, row, state = next((e, r, s) for e, cost, r, s in _arcs(codes, row, state) if prices[row][state] == cost + prices[r][s])
        edits.append(letter)
    return prices[0][NOTHING], "".join(edits)


def _initial(role: str) -> str:
    return role[0] if role[:1] in ("s", "u", "a") else "o"


def _diagnose(turns: Iterable[dict]) -> dict:
    """Counts of the faults of one conversation, and its cheapest repair."""
    codes, seen, turn_numbers, first, last = [], set(), 0, None, None
    found, before = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0), None
    for turn in turns:
        role, text, number = turn["role"], turn["text"], turn["turn"]
        if number is not None and number != last:
            first, last, turn_numbers = number if first is None else first, number, turn_numbers + 1
        end = text.rstrip(SPACES)[-1:]
        key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        fault = "blank" if not end else "duplicate" if key in seen else "truncated" if end not in ".!?" else None
        seen.add(key)
        if fault:
            found[fault] += 1
        code = GONE if fault in ("blank", "duplicate") else _initial(role)
        codes.append(code.upper() if fault == "truncated" else code)
        found["illegal"] += before is not None and before + role[:1] not in LEGAL_PAIRS
        before = role[:1]
    cost, edits = cheapest_edits("".join(codes))
    return found | {"gaps": 0 if first is None else last - first + 1 - turn_numbers, "cost": cost, "audit": edits}


DIAGNOSES = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())])
REPAIRED = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
DIGESTS = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])
ORDER = ["conv_id", "turn", "role", "text"]


def _streamed(rows: DataFrame, order: list[str], work, schema: pa.Schema, columns: str) -> DataFrame:
    """``work`` over each conversation's rows in order; rows pass through one by one, however many there are."""
    convert = lambda batches: _batches(chain.from_iterable(work(conv, some) for conv, some in groupby(_rows(batches), lambda r: r["conv_id"])), schema)
    return rows.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(convert, columns)


def _turns(turns: DataFrame) -> DataFrame:
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))


def diagnose(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits (``audit``) of each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Rows follow by turn, nulls
    first, and turns of one number by role and text. Null roles and texts are empty. Rows
    without a ``conv_id`` make up one conversation. Of a row only its role's initial, the
    state of its text and a digest are kept in memory.
    """
    work = lambda conv, rows: [{"conv_id": conv} | _diagnose(rows)]
    columns = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    return _streamed(_turns(turns), ORDER, work, DIAGNOSES, columns)


def _repair(conv: int | None, rows: Iterator[dict]) -> Iterator[dict]:
    edits, state, position = next(rows)["audit"], NOTHING, 0
    for edit in edits:
        turn = {"role": "", "text": ""} if edit == INSERT else next(rows)
        if edit == DELETE:
            continue
        role, after = (turn["role"], KEPT[state, turn["role"][0]]) if edit == KEEP else NEXT[state]
        yield {"conv_id": conv, "position": position, "edit": edit, "role": role, "text": turn["text"]}
        state, position = after, position + 1


def repair(turns: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``position`` (from 0), ``edit``, ``role`` and ``text``; inserted texts are empty."""
    rows = _turns(turns).withColumn("audit", F.lit(None).cast("string"))
    heads = diagnoses.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), "audit")
    columns = "conv_id long, position long, edit string, role string, text string"
    order = [F.col("conv_id"), F.col("audit").isNull(), *map(F.col, ORDER[1:])]  # the edits come before the turns
    return _streamed(heads.unionByName(rows), order, _repair, REPAIRED, columns)


def _digest(conv: int | None, rows: Iterator[dict]) -> list[dict]:
    digest = hashlib.sha256()
    for row in rows:
        digest.update(f"{chr(10) if row['position'] else ''}{row['role']}:{row['text']}".encode())
    return [{"conv_id": conv, "repaired_sha256": digest.hexdigest()}]


def repair_report(turns: DataFrame) -> DataFrame:
    """Each conversation's diagnosis with a digest of its repaired ``role:text`` lines.

    A conversation of which nothing is left has the digest of an empty text.
    """
    found = stored(diagnose(turns), "diagnoses")
    digests = _streamed(repair(turns, found), ["conv_id", "position"], _digest, DIGESTS, "conv_id long, repaired_sha256 string")
    digests = digests.withColumnRenamed("conv_id", "repaired_id")
    joined = found.join(digests, F.col("conv_id").eqNullSafe(F.col("repaired_id")), "left").drop("repaired_id")
    return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)))
