"""Fill-in-the-middle training texts.

Each text is cut into a prefix, a middle and a suffix at two places drawn from its id, and the parts are put in an order that
lets a model learn to write the middle: prefix, suffix, middle (``psm``) or suffix, prefix, middle (``spm``). Some texts stay
``plain``.

Places are numbers of characters, but texts are UTF-8 bytes. ``BoundarySet`` holds the bytes at which the characters of a few
MB of texts begin, in the way of a Roaring bitmap: containers of 65,536 positions, each a list, a bitmap or a list of runs,
whichever is smallest, with the number of members before each container. The k-th boundary is found by a search over
these numbers and a selection inside one container, however long the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .hashing import in_parts

CONTAINER = 1 << 16
MARKERS = ("<P>", "<S>", "<M>")


class PositionList:
    """Container of few members: their places."""

    def __init__(self, inside: np.ndarray):
        self.at = np.flatnonzero(inside).astype(np.uint16)

    def select(self, rank: np.ndarray) -> np.ndarray:
        return self.at[rank].astype(np.int64)


class Bitmap:
    """Container of many scattered members: one bit per place, and the members before each 64 places."""

    def __init__(self, inside: np.ndarray):
        padded = np.zeros(-(-len(inside) // 64) * 64, bool)
        padded[:len(inside)] = inside
        self.bits = np.packbits(padded).reshape(-1, 8)
        self.before = np.cumsum(np.bitwise_count(self.bits).sum(axis=1)) - np.bitwise_count(self.bits).sum(axis=1)

    def select(self, rank: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.before, rank, "right") - 1
        reached = np.cumsum(np.unpackbits(self.bits[word], axis=1), axis=1)
        return word * 64 + np.argmax(reached == (rank - self.before[word] + 1)[:, None], axis=1)


class Runs:
    """Container of members in a row: first place of each run, and the members before it."""

    def __init__(self, inside: np.ndarray):
        edges = np.diff(np.concatenate(([0], inside.view(np.int8), [0])))
        self.first = np.flatnonzero(edges == 1)
        length = np.flatnonzero(edges == -1) - self.first
        self.before = np.cumsum(length) - length

    def select(self, rank: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.before, rank, "right") - 1
        return self.first[run] + rank - self.before[run]


def container(inside: np.ndarray) -> PositionList | Bitmap | Runs:
    """The smallest container for the marked places."""
    runs = np.count_nonzero(inside[1:] > inside[:-1]) + int(inside[0])
    sizes = {Runs: 4 * runs, PositionList: 2 * np.count_nonzero(inside), Bitmap: CONTAINER // 8}
    return min(sizes, key=sizes.get)(inside)


class BoundarySet:
    """The marked positions of a boolean array, to be found by rank."""

    def __init__(self, marked: np.ndarray):
        parts = [marked[at:at + CONTAINER] for at in range(0, len(marked), CONTAINER)]
        self.containers = [container(x) for x in parts]
        self.before = np.concatenate(([0], np.cumsum([np.count_nonzero(x) for x in parts], dtype=np.int64)))

    def select(self, rank: np.ndarray) -> np.ndarray:
        """Positions of the members with these ranks, counted from 0."""
        home = np.searchsorted(self.before, rank, "right") - 1
        found = np.empty(len(rank), np.int64)
        for at in np.unique(home):
            own = home == at
            found[own] = at * CONTAINER + self.containers[at].select(rank[own] - self.before[at])
        return found


def draws(id_col: Column, seed: int) -> list[Column]:
    """Four repeatable numbers below 2^32 for an id; a null id draws like an empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", plain_percent: int = 10,
                   spm_percent: int = 20, seed: int = 1) -> DataFrame:
    """Per row: doc_id, n (characters), form, prefix_chars, middle_chars and output, the rearranged text.

    Cuts fall anywhere between characters, also before the first and after the last. Null texts count as empty. Empty texts, texts
    that hold one of the ``MARKERS`` and a share of ``plain_percent`` stay plain, with null lengths; of the others
    ``spm_percent`` start with the suffix. Rows that repeat an id and text give equal rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second, last = (x.encode() for x in MARKERS)
        for batch in batches:
            for rows, texts in in_parts(batch):
                begins = np.append((texts.data & 0xC0) != 0x80, True)
                n = texts.per_text(begins[:-1]).astype(np.int64)
                one, other, keep, order = (rows[f"_h{i}"].to_numpy() for i in range(4))
                cuts = np.sort(np.stack((one % (n + 1), other % (n + 1))), axis=0)
                at = BoundarySet(begins).select((np.cumsum(n) - n + cuts).ravel()).reshape(2, -1)
                data, out, forms = texts.data.tobytes(), [], []
                for a, b, c, d, is_plain, is_spm in zip(
                        texts.bounds[:-1].tolist(), *at.tolist(), texts.bounds[1:].tolist(),
                        (keep % 100 >= 100 - plain_percent).tolist(), (order % 100 < spm_percent).tolist()):
                    if is_plain or a == d or any(data.find(x, a, d) >= 0 for x in (first, second, last)):
                        forms.append("plain")
                        out.append(data[a:d])
                    elif is_spm:
                        forms.append("spm")
                        out.append(b"".join((second, data[c:d], first, data[a:b], last, data[b:c])))
                    else:
                        forms.append("psm")
                        out.append(b"".join((first, data[a:b], second, data[c:d], last, data[b:c])))
                plain = np.array(forms) == "plain"
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.array(n), pa.array(forms), pa.array(cuts[0], mask=plain),
                     pa.array(cuts[1] - cuts[0], mask=plain), pa.array(out, pa.binary()).cast(pa.string())],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    drawn = {f"_h{i}": h for i, h in enumerate(draws(F.col("doc_id"), seed))}
    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).withColumns(drawn)
            .mapInArrow(run, f"doc_id {docs.schema[id_col].dataType.simpleString()}, n long, form string, "
                             "prefix_chars long, middle_chars long, output string"))


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged."""
    first, second, middle = (F.get(F.split(output, "|".join(MARKERS), -1), i) for i in (1, 2, 3))
    return (F.when(form == "psm", F.concat(first, middle, second))
            .when(form == "spm", F.concat(second, middle, first)).otherwise(output))
