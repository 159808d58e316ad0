"""Token counts from a tokenizer compiled to a finite-state transducer.

For tokenizers that drop white space, cut the rest into words and merge byte
pairs within a word, whose last byte is marked. The transducer reads characters.
A transition says how many tokens more the text has than it would have had
without the character, so adding up what a text passes gives its count.

A state knows the kind of the open word and, for each ending of it that could
still become part of a longer token, that ending and the token before it. That
is all later merges depend on. Transitions are compiled when a text first needs
them and then only looked up.

Texts longer than a chunk are counted in chunks, by different tasks. A chunk's
state map says what it does to the state it is entered in. Blanks close every
word, so only the characters before the first one depend on that state. Maps
compose in order, and the result is exact wherever a text is cut.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CHUNK = 65_536
MAX_STATES = 200_000  # compiled states that a task keeps before it starts anew
LIMIT = 2048
CONTRACTIONS = {"'": "stmd", "'r": "e", "'v": "e", "'l": "l"}


class State(dict):
    """Transitions by character: (next state, tokens added). Compiled on first use."""

    __slots__ = ("machine", "number", "kind", "endings", "ended")

    def __init__(self, machine: "Transducer", kind: str, endings: tuple, ended: int):
        self.machine, self.number = machine, len(machine.states)
        self.kind, self.endings, self.ended = kind, endings, ended

    def __missing__(self, char: str) -> tuple["State", int]:
        state, added = self, 0
        for kind, symbols in self.machine.read_character(char):
            state, more = self.machine.step(state, kind, symbols)
            added += more
        self[char] = self.machine.share((state.number, added), (state, added))
        return self[char]


class Transducer:
    """Counts tokens as ``Tokenizer.encode`` does, special strings in a text included."""

    def __init__(self, definition: str):
        self.tokenizer, parts = Tokenizer.from_str(definition), json.loads(definition)
        model = parts["model"]
        self.end = model.get("end_of_word_suffix")
        if model["type"] != "BPE" or not self.end:
            raise ValueError("needs a byte-pair tokenizer that marks the ends of words")
        pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"])
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.vocabulary = set(model["vocab"])
        self.openings = {t[:n] for t in self.vocabulary for n in range(1, len(t.removesuffix(self.end)))}
        self.special = re.compile("|".join(re.escape(t["content"]) for t in parts["added_tokens"]) or r"(?!)")
        self.characters: dict[str, list] = {}
        self.follows: dict[tuple, bool] = {}
        self.restart()

    def restart(self) -> None:
        self.states: dict[tuple, State] = {}
        self.shared: dict[tuple, tuple] = {}  # one copy of each ending and transition
        self.start = self.state("gap", (("", "", 0),), 0)

    def share(self, key: tuple, value: tuple) -> tuple:
        return self.shared.setdefault(key, value)

    def state(self, kind: str, endings: tuple, ended: int) -> State:
        key = kind, endings, ended
        if key not in self.states:
            self.states[key] = State(self, *key)
        return self.states[key]

    def read_character(self, char: str) -> list[tuple[str, str]]:
        """Kind and byte symbols of what the tokenizer makes of a character."""
        if char not in self.characters:
            pieces = lambda text: self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
            found = []
            for c in self.tokenizer.normalizer.normalize_str(char):
                own = pieces(c)
                kind = ("gap" if not own else "letters" if len(pieces("a" + c)) == 1
                        else "signs" if len(pieces("!" + c)) == 1 else "digit")
                found.append((kind, own[0][0] if own else ""))
            self.characters[char] = found
        return self.characters[char]

    def merged(self, symbols: list[str]) -> list[str]:
        """Byte-pair merging: the earliest rule first, from the left."""
        while len(symbols) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(symbols, symbols[1:])))
            if rank == len(self.ranks):
                break
            symbols = [*symbols[:at], symbols[at] + symbols[at + 1], *symbols[at + 2:]]
        return symbols

    def can_follow(self, before: str, token: str) -> bool:
        """Whether merging leaves the two tokens as they are. A sequence is what
        merging gives exactly if that holds for all its neighbours."""
        key = before, token
        if key not in self.follows:
            if len(self.follows) > 10 * MAX_STATES:
                self.follows.clear()
            plain = token.removesuffix(self.end)
            symbols = [*before, *plain[:-1], plain[-1] + token[len(plain):]]
            self.follows[key] = self.merged(symbols) == [t for t in key if t]
        return self.follows[key]

    def append(self, endings: tuple, symbol: str) -> tuple[tuple, int]:
        """A word's endings after one more symbol, and the tokens it has if it
        stops there. Both count from the tokens before the symbol."""
        def last(mark: str) -> tuple[str, int]:
            return next((text + symbol + mark, tokens + 1) for text, before, tokens in endings
                        if text + symbol + mark in self.vocabulary and self.can_follow(before, text + symbol + mark))

        (token, tokens), (_, ended) = last(""), last(self.end)
        longer = tuple((text + symbol, before, n) for text, before, n in endings if text + symbol in self.openings)
        return (*longer, ("", token, tokens)), ended

    def step(self, state: State, kind: str, symbols: str) -> tuple[State, int]:
        if kind == "gap":
            return self.start, 0
        closing = CONTRACTIONS.get(state.kind, "")
        if kind == "letters" and symbols in closing:
            # The apostrophe and its letters are one word after all.
            word = state.kind + symbols
            apart = sum(len(self.merged([*part[:-1], part[-1] + self.end])) for part in state.kind)
            return self.start, len(self.merged([*word[:-1], word[-1] + self.end])) - apart
        open_kind = "signs" if state.kind == "'" else "letters" if state.kind in CONTRACTIONS else state.kind
        same = kind == open_kind and kind != "digit"
        endings, ended, before = (state.endings, 0, state.ended) if same else (self.start.endings, 0, 0)
        for symbol in symbols:
            endings, ended = self.append(endings, symbol)
        if kind == "digit":
            return self.start, ended
        if not same and symbols == "'":
            kind = "'"
        elif state.kind == "'" and "'" + symbols in CONTRACTIONS:
            kind = "'" + symbols
        base = endings[-1][2]
        endings = tuple(self.share(e, e) for e in ((text, token, n - base) for text, token, n in endings))
        return self.state(kind, endings, ended - base), ended - before

    def count(self, text: str) -> int:
        total = 0
        for place, part in enumerate(self.special.split(text)):
            total += place > 0
            state = self.start
            for char in unicodedata.normalize("NFC", part):
                state, added = state[char]
                total += added
        if len(self.states) > MAX_STATES:
            self.restart()
        return total


@lru_cache(maxsize=4)
def compiled(definition: str) -> Transducer:
    return Transducer(definition)


class StateMap(NamedTuple):
    """What a chunk does to the state it is entered in: ``head`` runs from that
    state, then come ``tokens`` and the state that ``tail`` leads to. Without a
    blank (``tail`` is None) all of the chunk is head."""
    head: str
    tokens: int
    tail: str | None


def state_map(machine: Transducer, chunk: str) -> StateMap:
    blanks = [at for at in (chunk.find(b) for b in " \n") if at >= 0]
    if not blanks:
        return StateMap(chunk, 0, None)
    first, last = min(blanks), max(chunk.rfind(b) for b in " \n")
    return StateMap(chunk[:first], machine.count(chunk[first:last]), chunk[last + 1:])


def compose(machine: Transducer, a: StateMap, b: StateMap) -> StateMap:
    """The map of two neighbouring chunks. Associative."""
    if a.tail is None:
        return StateMap(a.head + b.head, b.tokens, b.tail)
    if b.tail is None:
        return StateMap(a.head, a.tokens, a.tail + b.head)
    return StateMap(a.head, a.tokens + machine.count(a.tail + b.head) + b.tokens, b.tail)


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = LIMIT, chunk: int = CHUNK) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes (UTF-8), n_tokens, and over_limit,
    which says whether there are more tokens than ``limit``.

    Counts equal the tokenizer library's for the same file, without tokens added
    at the ends. NULL counts as empty. Reads doc_id and text; other columns are
    ignored. Repeated rows give a row each.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        machine = compiled(definition.value)
        for batch in texts:
            yield batch.map(machine.count)

    @F.pandas_udf("head string, tokens long, tail string")
    def maps(chunks: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        machine = compiled(definition.value)
        for batch in chunks:
            yield pd.DataFrame([state_map(machine, c) for c in batch], columns=StateMap._fields)

    def joined(rows: pd.DataFrame) -> pd.DataFrame:
        machine = compiled(definition.value)
        parts = (StateMap(r.head, r.tokens, r.tail if isinstance(r.tail, str) else None)
                 for r in rows.sort_values("place").itertuples())
        whole = reduce(lambda a, b: compose(machine, a, b), parts)
        tokens = machine.count(whole.head) + whole.tokens + machine.count(whole.tail or "")
        return pd.DataFrame({"key": rows["key"][:1], "n_tokens": [tokens]})

    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size, key = F.length("text"), F.sha2("text", 256).alias("key")
    short = docs.filter(size <= chunk).select("doc_id", F.octet_length("text").alias("n_bytes"), count("text").alias("n_tokens"))
    long = docs.filter(size > chunk)
    starts = F.sequence(F.lit(0), F.floor((size - 1) / chunk).cast("int"))
    chunks = (long.select(key, F.posexplode(F.transform(starts, lambda i: F.substring("text", i * chunk + 1, F.lit(chunk)))).alias("place", "chunk"))
              .dropDuplicates(["key", "place"]))
    totals = (chunks.select("key", "place", maps("chunk").alias("map")).select("key", "place", "map.*")
              .groupBy("key").applyInPandas(joined, "key string, n_tokens long"))
    counted = short.unionByName(long.select("doc_id", F.octet_length("text").alias("n_bytes"), key).join(totals, "key").drop("key"))
    return counted.select("doc_id", F.col("n_bytes").cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of the whole ``documents`` table, by the tokenizer
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    return token_counts(spark.read.parquet(f"{source_dir}/documents.parquet"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
