"""Which tokens of two tokenizers stand for the same bytes of a text."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.common import free_names, slices
from tillcast.llm.tokenizers import Encoder, clean
from tillcast.session import cut_lineage

BYTE_BPE, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: No token reaches from a visible character into the space after it, so what stands between such spaces is encoded apart.
WORD_END = re.compile(r"(?<=\S) ")
#: Where none of these occur, every space is such an end.
WIDER_SPACES = [chr(c) + " " for c in range(0x3001) if chr(c).isspace()]
BLOCK_WORDS = 256
SLICE_BYTES = 1 << 20
#: Groups with more links than this are summed up by token before the links are made.
WIDE = 64
HOT_PAIRS = 1 << 16
#: A pair of token ids is one number: a * BASE + b.
BASE = 1 << 31
RESULT = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pairs array<bigint>, pair_links array<bigint>"


@dataclass(frozen=True)
class Side:
    """A tokenizer that reads a text behind one space, and what it knows of its tokens."""

    encode: Callable[[list[str]], list[list[int]]]
    content: list[bytes]

    @cached_property
    def sizes(self) -> np.ndarray:
        """Bytes of each token."""
        return np.array([len(held) for held in self.content], np.int64)

    @cached_property
    def names(self) -> np.ndarray:
        """Each token id as text, followed by a comma, and in a second row by a sign that ends the side's part of a group."""
        return np.array([[f"{token}{sign}" for token in range(len(self.content))] for sign in (",", self.sign)], object)

    sign: str = ";"

    def tokens(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of all words one after the other, their number for each word, and whether they give back the word.

        The words are encoded in running text.  If a token reaches from one word
        into the next, or doesn't hold the text's own bytes, each half of the
        words is encoded apart.
        """
        texts = [" ".join(words[start:start + BLOCK_WORDS]) for start in range(0, len(words), BLOCK_WORDS)]
        tokens = list(chain.from_iterable(self.encode(texts)))
        ids = np.array(tokens, np.int64)
        same = b"".join(map(self.content.__getitem__, tokens)) == "".join([f" {text}" for text in texts]).encode()
        reached = np.concatenate([[0], np.cumsum(self.sizes[ids])])
        ends = np.cumsum([len(word.encode()) + 1 for word in words])
        last = np.minimum(np.searchsorted(reached, ends), len(ids))
        if same and (reached[last] == ends).all():
            return ids, np.diff(last, prepend=0), np.ones(len(words), bool)
        if len(words) == 1:
            return ids, np.array([len(ids)]), np.zeros(1, bool)
        halves = self.tokens(words[:len(words) // 2]), self.tokens(words[len(words) // 2:])
        return tuple(np.concatenate(both) for both in zip(*halves, strict=True))


def _printable_bytes() -> dict[str, int]:
    """The character that a byte-level vocabulary file has for each byte: itself if it can be printed, or else one from U+0100 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}


def byte_level(content: bytes) -> Side:
    """Side A: a byte-level BPE vocabulary from the content of its JSON file.  Special tokens are left out; their names are plain text."""
    file, byte = json.loads(content), _printable_bytes()
    special = {token["id"] for token in file["added_tokens"]}
    ranks = {bytes(byte[c] for c in entry): token for entry, token in file["model"]["vocab"].items() if token not in special}
    held = dict(zip(ranks.values(), ranks, strict=True))
    encode = Encoder(ranks).encode
    return Side(lambda texts: [encode(" " + text) for text in texts], [held.get(token, b"") for token in range(max(held) + 1)], "|")


def pieces(content: bytes) -> Side:
    """Side B: a SentencePiece vocabulary from the content of its model file; it puts a space before the text itself."""
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    names = [model.id_to_piece(token) for token in range(model.get_piece_size())]
    held = [bytes([int(name[3:5], 16)]) if model.is_byte(token) else name.replace("▁", " ").encode() for token, name in enumerate(names)]
    space = [model.piece_to_id("▁")]
    return Side(lambda texts: [ids or space for ids in model.encode(texts, num_threads=1)], held)


@lru_cache(maxsize=2)
def _sides(byte_content: bytes, piece_content: bytes) -> tuple[Side, Side]:
    return byte_level(byte_content), pieces(piece_content)


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count says."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def _before(counts: np.ndarray) -> np.ndarray:
    return np.cumsum(counts) - counts


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """All pairs of tokens that share bytes, as ``doc, start, end_a, end_b``.

    The tables have ``doc``, ``start`` and ``end_a`` or ``end_b``, ordered by
    ``start``.  Of two tokens that overlap, one covers the start of the other;
    so each side is matched with the covering tokens of the other side, and
    both results are united.  Tokens that start together are found once.
    """
    inside_b = pd.merge_asof(a, b, on="start", by="doc")
    inside_a = pd.merge_asof(b, a, on="start", by="doc", allow_exact_matches=False)
    return pd.concat([inside_b, inside_a[inside_a["end_a"] > inside_a["start"]]], ignore_index=True)


def _links(token_a: np.ndarray, n_a: np.ndarray, token_b: np.ndarray, n_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, id pair and number of links, for all tokens of both sides that share a group.

    In wide groups, tokens are counted by id first, so a long text without a
    common token end doesn't give a row for each link.
    """
    first_a, first_b = _before(n_a), _before(n_b)
    narrow = np.flatnonzero(n_a * n_b <= WIDE)
    left = _ranges(first_a[narrow], n_a[narrow])
    group = np.repeat(narrow, n_a[narrow])
    right = _ranges(first_b[group], n_b[group])
    found = [(np.repeat(group, n_b[group]), np.repeat(token_a[left], n_b[group]) * BASE + token_b[right], np.ones(len(right), np.int64))]
    for wide in np.flatnonzero(n_a * n_b > WIDE).tolist():
        (ids_a, count_a), (ids_b, count_b) = (np.unique(token[first[wide]:first[wide] + n[wide]], return_counts=True)
                                              for token, first, n in ((token_a, first_a, n_a), (token_b, first_b, n_b)))
        pair = np.add.outer(ids_a * BASE, ids_b).ravel()
        found.append((np.full(len(pair), wide), pair, np.multiply.outer(count_a, count_b).ravel()))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def _words(text: str) -> list[str]:
    wider = text[0] == " " or any(space in text for space in WIDER_SPACES)
    return WORD_END.split(text) if wider else text.split(" ")


def align_texts(texts: list[str | None], side_a: Side, side_b: Side) -> pa.Table:
    """The fields of ``RESULT`` for each text; see ``align``."""
    words = [_words(clean(text)) if text else [] for text in texts]
    word_doc = np.repeat(np.arange(len(texts)), [len(w) for w in words])
    code, distinct = pd.factorize(np.array([word for w in words for word in w], object))
    found = [side.tokens(list(distinct)) for side in (side_a, side_b)]
    lost = np.zeros(len(texts), bool)
    lost[word_doc[~(found[0][2] & found[1][2])[code]]] = True
    code, word_doc = code[~lost[word_doc]], word_doc[~lost[word_doc]]

    frames, tokens = [], []
    for side, name, (ids, counts, _) in zip((side_a, side_b), ("end_a", "end_b"), found, strict=True):
        ids = ids[_ranges(_before(counts)[code], counts[code])]
        end = np.cumsum(side.sizes[ids])
        frames.append(pd.DataFrame({"doc": np.repeat(word_doc, counts[code]), "start": end - side.sizes[ids], name: end}, copy=False))
        tokens.append(ids)
    shared = overlaps(*frames)
    end_a, end_b = shared["end_a"].to_numpy(), shared["end_b"].to_numpy()
    cuts = np.sort(end_a[end_a == end_b])
    group_a, group_b = (np.searchsorted(cuts, frame["start"].to_numpy(), "right") for frame in frames)
    n_a, n_b = (np.bincount(group, minlength=len(cuts)) for group in (group_a, group_b))
    group_doc = np.zeros(len(cuts), np.int64)
    group_doc[group_a] = frames[0]["doc"].to_numpy()

    # A group's tokens of both sides stand together; the last token of either side is followed by another sign.
    place_a = np.arange(len(tokens[0])) + _before(n_b)[group_a]
    place_b = np.arange(len(tokens[1])) + np.cumsum(n_a)[group_b]
    parts = np.empty(len(place_a) + len(place_b), object)
    for side, ids, place, n in ((side_a, tokens[0], place_a, n_a), (side_b, tokens[1], place_b, n_b)):
        last = np.zeros(len(ids), np.int64)
        last[np.cumsum(n) - 1] = 1
        parts[place] = side.names[last, ids]
    per_doc = [np.bincount(frame["doc"], minlength=len(texts)) for frame in frames]
    ends = np.cumsum(per_doc[0] + per_doc[1]).tolist()
    written = ["".join(parts[start:end].tolist())[:-1] for start, end in zip([0, *ends], ends, strict=False)]

    group, pair, links = _links(tokens[0], n_a, tokens[1], n_b)
    doc = group_doc[group]
    order = np.lexsort((pair, doc))
    doc, pair, links = doc[order], pair[order], links[order]
    first = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (pair[1:] != pair[:-1])])) if len(doc) else order
    links = np.add.reduceat(links, first) if len(doc) else links
    doc, pair = doc[first], pair[first]
    offsets = np.searchsorted(doc, np.arange(len(texts) + 1)).astype(np.int32)
    lists = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, pa.int64())) for values in (pair, links)]
    all_links = np.concatenate([[0], np.cumsum(links)])
    numbers = [*per_doc, np.bincount(group_doc, minlength=len(texts)), np.diff(all_links[offsets])]
    return pa.table([*(pa.array(n, pa.int64()) for n in numbers), pa.array(written, pa.string()), *lists],
                    names=["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "pair_links"])


def align(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """``doc_id`` and the fields of ``RESULT``: how the tokens of two vocabularies correspond in each text.

    Side A is a byte-level vocabulary, side B one of word pieces, both from
    ``folder`` (by default the environment variable TOKENIZER_DIR).  Both read
    the text behind one space.  Where tokens of both sides end together the
    text is cut into groups.  ``groups`` lists them as
    ``a1,a2|b1;a3|b2,b3``.  All A and B tokens of a group are linked: ``pairs``
    has each linked pair of ids once, as ``a * BASE + b``, and ``pair_links``
    the number of its links.

    Null and empty texts, and texts that a side can't give back, have no
    tokens.  Repeated rows stay repeated; other columns are ignored.
    """
    contents = []
    for name in (BYTE_BPE, PIECES):
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            contents.append(file.read())

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = _sides(*contents)
        for batch in batches:
            sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column("text")), 0)
            for part in slices(np.asarray(sizes) + 1, SLICE_BYTES):
                rows = batch.slice(part.start, part.stop - part.start)
                table = align_texts(rows.column("text").to_pylist(), *sides)
                yield from table.add_column(0, "doc_id", rows.column("doc_id")).to_batches()

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(aligned, f"doc_id {kind}, {RESULT}")


def with_corpus_counts(aligned: DataFrame, hot_pairs: int = HOT_PAIRS) -> DataFrame:
    """Add how common each row's links are in the corpus; ``pairs`` and ``pair_links`` go.

    A pair's count is the number of rows that have it.  ``count_sum`` adds up
    the counts of all links, and ``n_best`` counts the links whose pair is the
    most common one of its A token, ties included.

    Pairs with at least one in ``hot_pairs`` of all entries are broadcast: no
    more than ``hot_pairs`` can be so common.  The rest is joined by shuffle.
    """
    row, = free_names(aligned, "row")
    rows = cut_lineage(aligned.withColumn(row, F.monotonically_increasing_id()))
    entries = rows.select(row, F.inline(F.arrays_zip("pairs", "pair_links")))
    counts = cut_lineage(entries.groupBy("pairs").agg(F.count("*").alias("docs")))
    best = counts.groupBy(F.expr(f"pairs div {BASE}").alias("a")).agg(F.max("docs").alias("most"))
    counts = cut_lineage(counts.withColumn("a", F.expr(f"pairs div {BASE}")).join(best, "a")
                         .select("pairs", "docs", (F.col("docs") == F.col("most")).alias("best")))
    total = counts.agg(F.sum("docs")).first()[0] or 0
    hot = F.col("docs") * hot_pairs >= total
    common = entries.join(F.broadcast(counts.where(hot)), "pairs", "left")
    rare = common.where("docs is null").select(row, "pairs", "pair_links").join(counts.where(~hot), "pairs")
    sums = (common.where("docs is not null").unionByName(rare).groupBy(row)
            .agg(F.sum(F.when(F.col("best"), F.col("pair_links")).otherwise(0)).alias("n_best"),
                 F.sum(F.col("pair_links") * F.col("docs")).alias("count_sum")))
    return (rows.drop("pairs", "pair_links").join(sums, row, "left").drop(row)
            .withColumns({name: F.coalesce(name, F.lit(0)) for name in ("n_best", "count_sum")}))
