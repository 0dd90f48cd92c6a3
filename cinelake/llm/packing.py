"""Packing documents into training sequences of a fixed length.

Best fit, longest first: a document goes into the open bin with the least room that
still suffices and that takes it. A bin takes no second document of a duplicate
cluster and only a few of one source, which it knows from bitmaps; where the tightest
bin refuses, the search goes on to the next roomier one.

Documents are dealt at random into shards of a few thousand, which are packed side by
side. A shard's bins are filled almost as well as those of the whole corpus would be.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.storage import written

#: Documents of a shard, about.
SHARD = 4096


class Bins:
    """Open bins of one shard, in order of their room."""

    def __init__(self, capacity: int, per_source: int):
        self.capacity, self.per_source = capacity, per_source
        self.by_room: dict[int, list[int]] = defaultdict(list)
        self.rooms = 0  # bit r is set while a bin with room r is open
        self.clusters: list[int] = []
        self.sources: list[list[int]] = []  # the bitmap at k has the sources with more than k documents

    def open(self) -> int:
        self.clusters.append(0)
        self.sources.append([0] * self.per_source)
        return len(self.clusters) - 1

    def place(self, size: int, cluster: int, source: int) -> tuple[int, int]:
        """``(bin, offset)`` for a document; ``cluster`` and ``source`` are bitmaps with its own bit, or 0."""
        found, room, above = -1, self.capacity, self.rooms >> size
        while above:
            skip = (above & -above).bit_length() - 1
            r = size + skip
            bins = self.by_room[r]
            for i in range(len(bins) - 1, -1, -1):
                b = bins[i]
                if not (self.clusters[b] & cluster or self.sources[b][-1] & source):
                    found, room = b, r
                    bins[i] = bins[-1]
                    bins.pop()
                    if not bins:
                        self.rooms ^= 1 << r
                    break
            if found >= 0:
                break
            above &= above - 1
        if found < 0:
            found = self.open()
        self.clusters[found] |= cluster
        planes = self.sources[found]
        for k, plane in enumerate(planes):
            if not plane & source:
                planes[k] |= source
                break
        left = room - size
        if left:
            self.by_room[left].append(found)
            self.rooms |= 1 << left
        return found, self.capacity - room


def _bits(values: pd.Series) -> list[int]:
    """A bit for each value that occurs more than once; 0 for others and for nulls."""
    again = values[values.notna() & values.duplicated(keep=False)]
    bit = {v: 1 << i for i, v in enumerate(pd.unique(again))}
    return [bit.get(v, 0) for v in values]


def pack(docs: DataFrame, capacity: int = 2048, per_source: int = 4) -> DataFrame:
    """``(bin_id, at, doc_id, piece, n_tokens)``: where each piece of each document goes.

    ``docs`` has ``doc_id``, ``n_tokens``, ``source`` and ``cluster`` (copies share one). A document longer
    than ``capacity`` is cut: its full pieces fill bins of their own, the last one is
    packed like a short document. No bin has two documents of a cluster or more than
    ``per_source`` of a source; a null source or cluster is unlike any other. Every row is
    packed; one without tokens (0 or null) gets a piece of size 0 in some bin."""
    rows = docs.select("doc_id", F.coalesce(F.col("n_tokens").cast("long"), F.lit(0)).alias("n_tokens"), "source", "cluster")
    rows = written(rows, "sizes")  # counting the tokens is dear, and the rows are needed twice
    n_shards = rows.count() // SHARD + 1
    shard = F.pmod(F.xxhash64("doc_id", "cluster", "n_tokens"), F.lit(n_shards))

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        group = group.assign(last=group["n_tokens"] % capacity, full=group["n_tokens"] // capacity)
        group = group.sort_values(["last", "cluster", "doc_id"], ascending=[False, True, True], kind="stable")
        bins, out, name = Bins(capacity, per_source), [], int(group["shard"].iloc[0])
        clusters, sources = _bits(group["cluster"]), _bits(group["source"])
        for doc_id, last, full, cluster, source in zip(group["doc_id"], group["last"], group["full"], clusters, sources):
            for piece in range(full):
                out.append((bins.open(), 0, doc_id, piece, capacity))
            if last or not full:
                out.append((*bins.place(last, cluster, source), doc_id, full, last))
        packed = pd.DataFrame(out, columns=["bin", "at", "doc_id", "piece", "n_tokens"])
        packed.insert(0, "bin_id", [f"{name}-{b}" for b in packed.pop("bin")])
        return packed

    schema = f"bin_id string, at long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece long, n_tokens long"
    return rows.withColumn("shard", shard).groupBy("shard").applyInPandas(fill, schema)


def copies(text: str = "text"):
    """A cluster for documents with the same words, whatever their case and white space; null without text."""
    return F.when(F.col(text).isNotNull(), F.xxhash64(F.regexp_replace(F.lower(text), r"\s+", " ")))
