"""Token counts, token alignment and conversation repair against plain versions."""

from __future__ import annotations

import hashlib
import heapq
import os
import random
from collections import Counter, defaultdict
from functools import reduce
from itertools import product

import pytest
import sentencepiece
from tokenizers import Tokenizer

from caregrid.llm.chat_repair import SYMBOLS, cheapest_edits, repair_digests, repaired_conversations
from caregrid.llm.token_alignment import aligned_tokens
from caregrid.llm.token_counts import Transducer, compose, state_map, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS = os.path.join(FOLDER, "word_bpe_49k.json")
BYTES = os.path.join(FOLDER, "byte_bpe_50k.json")
PIECES = os.path.join(FOLDER, "piece_bpe_32k.model")

# Made up: pieces that tokenizers treat in special ways.
PARTS = ["'", "'re", "'s", "'ll", "'v", "l", "r", "e", "s", "t", " ", "  ", "\n", " ", "é", "É", "é", "İ", "Σ", "ß",
         "中", "한", "1", "٣", "!", "..", "🙂", "<|endoftext|>", "<|startoftext|>", "<|", "|>", "▁", "\x00", "ABC", "ing",
         "the", "aaaa", "http://", "ﬁ", "½", "​", "<s>", "</s>", "<0x41>"]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(11)
    mixed = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(1, 30))) for _ in range(300)]
    plain = [" ".join(rng.choice(["the", "weather's", "Überraschung", "2024,", "tokenizing"]) for _ in range(40)) for _ in range(30)]
    return [None, "", " ", *mixed, *plain, plain[0], "x" * 5000, "word " * 3000 + "y" * 700]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i if i % 50 else None, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, place long")


def test_counts_equal_the_library(docs, texts):
    library = Tokenizer.from_file(WORDS)
    want = Counter()
    for i, t in enumerate(texts):
        n = len(library.encode(t or "", add_special_tokens=False).ids)
        want[i if i % 50 else None, len((t or "").encode()), n, n > 100] += 1
    for chunk in (37, 65_536):  # a text cut anywhere has the same count
        assert Counter(map(tuple, token_counts(docs, WORDS, limit=100, chunk=chunk).collect())) == want
    assert token_counts(docs.limit(0), WORDS).count() == 0


def test_state_maps_compose_in_any_grouping(texts):
    with open(WORDS, encoding="utf-8") as file:
        machine = Transducer(file.read())
    text = " ".join(t for t in texts if t)[:4000]
    maps = [state_map(machine, text[i:i + 50]) for i in range(0, len(text), 50)]
    left = reduce(lambda a, b: compose(machine, a, b), maps)
    assert left == reduce(lambda a, b: compose(machine, b, a), reversed(maps))
    assert machine.count(left.head) + left.tokens + machine.count(left.tail) == machine.count(text)


def plain_alignment(texts):
    """Every pair of tokens compared byte range by byte range."""
    first, second = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}

    def spans(pieces):
        ends, at = [], 0
        for p in pieces:
            ends.append((at, at + len(p)))
            at += len(p)
        return ends

    rows, holders = [], Counter()
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                   else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            a, b, bytes_a, bytes_b = [], [], [], []
        at_a, at_b = spans(bytes_a), spans(bytes_b)
        links = [(i, j) for i, s in zip(a, at_a) for j, o in zip(b, at_b) if s[0] < o[1] and o[0] < s[1]]
        ends = sorted({e for _, e in at_a} & {e for _, e in at_b})
        groups = [[",".join(str(i) for i, (s, e) in zip(ids, at) if start <= s and e <= end) for ids, at in ((a, at_a), (b, at_b))]
                  for start, end in zip([0, *ends], ends)]
        rows.append((len(a), len(b), len(groups), links, ";".join(map("|".join, groups))))
        holders.update(set(links))
    best = defaultdict(int)
    for (i, _), n in holders.items():
        best[i] = max(best[i], n)
    return [(a, b, g, len(links), written, hashlib.sha256(written.encode()).hexdigest() if written else "",
             sum(holders[x] == best[x[0]] for x in links), sum(holders[x] for x in links)) for a, b, g, links, written in rows]


def test_alignment_equals_comparing_all_tokens(spark, texts):
    short = [t for t in texts if not t or len(t) < 1000]
    docs = spark.createDataFrame([(i if i % 50 else None, t, "x") for i, t in enumerate(short)], "doc_id long, text string, section string")
    want = Counter((i if i % 50 else None, *row) for i, row in enumerate(plain_alignment(short)))
    assert Counter(map(tuple, aligned_tokens(docs, BYTES, PIECES).collect())) == want
    assert any(row[1] == 0 for row in want if row[0] and short[row[0]])  # a text that one side can't spell
    assert aligned_tokens(docs.limit(0), BYTES, PIECES).count() == 0


def cheapest_by_search(symbols: str) -> tuple[int, str]:
    """Cheapest edits found by trying all, ties by the letters."""
    allowed, queue, seen = {"": "su", "s": "u", "u": "a", "a": "u"}, [(0, "", 0, "")], set()
    while True:
        cost, letters, row, last = heapq.heappop(queue)
        if row == len(symbols) and last in ("", "a"):
            return cost, letters
        if (row, last) in seen:
            continue
        seen.add((row, last))
        edits = [(2, "I", row, r) for r in "ua"]
        if row < len(symbols):
            symbol = symbols[row]
            heapq.heappush(queue, (cost + 3, letters + "D", row + 1, last))
            if symbol != "-":
                edits += [(2 + symbol.isupper(), "R", row + 1, r) for r in "ua"] + [(symbol.isupper(), "K", row + 1, symbol.lower())]
        for price, letter, at, role in edits:
            if role in allowed[last]:
                heapq.heappush(queue, (cost + price, letters + letter, at, role))


def test_edits_are_the_cheapest():
    rng = random.Random(3)
    short = ["".join(s) for n in range(4) for s in product(SYMBOLS, repeat=n)]
    longer = ["".join(rng.choice(SYMBOLS + "suaua") for _ in range(rng.randrange(4, 15))) for _ in range(1500)]
    for symbols in short + longer:
        assert cheapest_edits(symbols)[:2] == cheapest_by_search(symbols), symbols


def test_repaired_turns(spark):
    # Made up: a good conversation, one with every fault, one without roles or texts.
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
            (2, 1, "user", "Why?"), (2, 3, "user", "Why?"), (2, 4, "assistant", " \n"), (2, 7, "assistant", "Because"),
            (2, 8, "user", "Thanks!"), (3, None, None, None), (3, None, "tool", "done.")]
    talks = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, rows string")
    got = {r.conv_id: r for r in repaired_conversations(talks).collect()}
    counts = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
    assert counts(got[1]) == (0, 0, 0, 0, 0, 0, "KKK")
    assert counts(got[2]) == (3, 1, 1, 1, 2, 9, "KDDKKI")
    assert [tuple(t) for t in got[2].turns] == [("user", "Why?"), ("assistant", "Because"), ("user", "Thanks!"), ("assistant", "")]
    assert counts(got[3]) == (0, 1, 0, 0, 1, 6, "DD")
    assert got[3].turns == []
    digest = {r.conv_id: r.repaired_sha256 for r in repair_digests(talks).collect()}
    assert digest[1] == hashlib.sha256(b"system:Be brief.\nuser:Hi?\nassistant:Hello.").hexdigest()
    assert digest[3] == hashlib.sha256(b"").hexdigest()
    assert repair_digests(talks.limit(0)).count() == 0
