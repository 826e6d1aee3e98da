"""Byte-level byte-pair encoding and decoding with DuckDB inside Spark tasks."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import duckdb
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from binwise.llm.tables import texts_of
from binwise.session import ship_package

#: Splits a text into the pieces that are encoded on their own.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Letters and numbers that Unicode has had since version 17 only (hexadecimal code points); they count as neither here.
LATER = """
558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8
16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128
1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

#: Distinct cuttings a Python worker remembers before it starts afresh.
REMEMBERED = 500_000
#: Documents whose new words are encoded by one query.
DOCUMENTS_PER_QUERY = 1000

#: A word is a string with one character for each token, of this code point plus the token's id.
FIRST_CHARACTER = 256

#: The pairs at every position of a word meet the merge table; the pair of least rank is
#: contracted from the left, until no pair of the word is in the table.
CONTRACT = """
WITH RECURSIVE step(word, symbols) AS (
    SELECT word, symbols FROM words
  UNION ALL
    SELECT word, replace(any_value(symbols), arg_min(pair, rank), chr(min(rank) + $first))
    FROM (SELECT word, symbols, substring(symbols, unnest(range(1, length(symbols))), 2) AS pair FROM step)
    JOIN merges USING (pair)
    GROUP BY word
)
SELECT word, arg_min(symbols, length(symbols)) AS symbols FROM step GROUP BY word
"""

#: Ordered aggregation puts the bytes of all tokens together again, with a space before each word.
DECODE = """
SELECT string_agg(if(pos = 1, ' ', '') || bytes, '' ORDER BY word, pos)
FROM (SELECT word, symbols, unnest(range(1, length(symbols) + 1)) AS pos FROM encoded)
JOIN vocabulary ON symbol = substring(symbols, pos, 1)
GROUP BY word // 64
ORDER BY word // 64
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Rank of every token in a .tiktoken file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def later_characters() -> str:
    """All characters of ``LATER``."""
    runs = [[int(c, 16) for c in run.split("-")] for run in LATER.split()]
    return "".join([chr(c) for run in runs for c in range(run[0], run[-1] + 1)])


def _solid(word: str) -> bool:
    """Whether a word is not empty and has no white space at its ends."""
    return bool(word) and not word[0].isspace() and not word[-1].isspace()


class Encoder:
    """Encodes and decodes texts by a rank table, remembering the words it has seen."""

    def __init__(self, ranks: dict[bytes, int]):
        self.con = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        symbol = {token: chr(rank + FIRST_CHARACTER) for token, rank in ranks.items()}
        self.bytes = {c: symbol[bytes([c])] for c in range(256)}
        self.split, self.later = regex.compile(SPLIT), frozenset(later_characters())
        later = "".join([rf"\U{c:0>8}" if c != "-" else c for run in LATER.split() for c in regex.split("(-)", run)])
        pattern = SPLIT.replace(r"[^\s\p{L}\p{N}]", rf"[[^\s\p{{L}}\p{{N}}][{later}]]")
        for kind in r" ?\p{L}", r" ?\p{N}":
            pattern = pattern.replace(kind, f" ?[{kind[2:]}--[{later}]]")
        self.split_later = regex.compile(pattern, regex.V1)
        pairs = [(symbol[t[:k]] + symbol[t[k:]], rank) for t, rank in ranks.items()
                 for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks]
        merges = pa.table({"pair": pa.array([p for p, _ in pairs], pa.string()),
                           "rank": pa.array([r for _, r in pairs], pa.int32())})
        vocabulary = pa.table({"symbol": list(symbol.values()), "bytes": [t.hex() for t in ranks]})
        self.con.execute("CREATE TABLE merges AS SELECT * FROM merges")
        self.con.execute("CREATE TABLE vocabulary AS SELECT * FROM vocabulary")
        self.ids = {chr(rank + FIRST_CHARACTER): f",{rank}" for rank in ranks.values()}
        self.seen: dict[str | tuple[str], tuple[str, bytes] | None] = {}

    def _pieces(self, pieces: set[str]) -> dict[str, tuple[str, bytes]]:
        """(",id,id...", decoded bytes) of each piece."""
        pieces = list(pieces)
        symbols = [p.encode().decode("latin-1").translate(self.bytes) for p in pieces]
        self.con.register("words", pa.table({"word": pa.array(range(len(pieces)), pa.int32()),
                                             "symbols": pa.array(symbols, pa.string())}))
        self.con.execute(f"CREATE OR REPLACE TEMP TABLE encoded AS {CONTRACT}", {"first": FIRST_CHARACTER})
        tokens = self.con.execute("SELECT symbols FROM encoded ORDER BY word").fetchall()
        decoded = "".join([text for text, in self.con.execute(DECODE).fetchall()]).split()
        return {piece: ("".join([self.ids[c] for c in own]), bytes.fromhex(text))
                for piece, (own,), text in zip(pieces, tokens, decoded, strict=True)}

    def _learn(self, words: dict[str | tuple[str], str]) -> None:
        # The slower pattern is for the rare texts with characters that the plain one takes for letters.
        pattern = self.split if self.later.isdisjoint("".join(words.values())) else self.split_later
        split = {key: pattern.findall(text) for key, text in words.items()}
        found = self._pieces(set().union(*split.values())) if split else {}
        for key, pieces in split.items():
            self.seen[key] = "".join([found[p][0] for p in pieces]), b"".join([found[p][1] for p in pieces])

    def encode(self, texts: list[str]) -> list[tuple[str, bytes]]:
        """For each text its ids (decimal, joined by commas) and the bytes these ids decode to.

        A space between two characters that are no white space always starts a
        new piece, so a text is cut there and each cutting is encoded once.  A
        text with other spaces is taken whole.
        """
        cut = []
        for text in texts:
            words = text.split(" ")
            words[0] = (words[0],)  # the only one without a space before it
            cut.append(words)
        used = set().union(*cut)
        if len(self.seen) > REMEMBERED:
            self.seen = {w: self.seen[w] for w in used & self.seen.keys()}
        new = {w: w[0] if isinstance(w, tuple) else " " + w for w in used - self.seen.keys()}
        plain = {w: text for w, text in new.items() if _solid(w[0] if isinstance(w, tuple) else w)}
        self._learn(plain)
        self.seen.update(dict.fromkeys(new.keys() - plain.keys()))
        rows = [[self.seen[w] for w in words] for words in cut]
        whole = {(text,): text for text, row in zip(texts, rows) if None in row}
        if whole:
            kept, self.seen = self.seen, {}
            self._learn(whole)
            rows = [[self.seen[(text,)]] if None in row else row for text, row in zip(texts, rows)]
            self.seen = kept
        return [("".join([r[0] for r in row])[1:], b"".join([r[1] for r in row])) for row in rows]


_encoders: dict[str, Encoder] = {}


def encode_documents(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """One row per document: doc_id, n_tokens, ids (decimal, joined by commas), decoded (bytes of these ids).

    ``rank_file`` is a .tiktoken file that every worker can read; by default the
    multilingual one in TOKENIZER_DIR.  Special tokens are ordinary text.  A null
    text is empty and has no tokens.  Rows without doc_id are left out.
    """
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ship_package(docs.sparkSession)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(path) or _encoders.setdefault(path, Encoder(read_ranks(path)))
        for batch in batches:
            for first in range(0, batch.num_rows, DOCUMENTS_PER_QUERY):
                part = batch.slice(first, DOCUMENTS_PER_QUERY)
                rows = encoder.encode(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([ids.count(",") + bool(ids) for ids, _ in rows], pa.int64()),
                     pa.array([ids for ids, _ in rows], pa.string()), pa.array([text for _, text in rows], pa.binary())],
                    names=["doc_id", "n_tokens", "ids", "decoded"])

    return texts_of(docs).mapInArrow(encoded, "doc_id long, n_tokens long, ids string, decoded binary")
