"""Count how many hashes in each text's hash set also occur in another text.

One row per hash would cost several times the payload size, so both shuffles use packed rows
(``parcels``): one row per sender and bucket, with arrays stored in binary columns. The first
shuffle sends hashes to their bucket as 32-bit fingerprints (``prints``) with their text ids
(``owners``). The second returns at most one partial count per text and shared fingerprint.
Fingerprint collisions only cause false positives, so counts are never underestimated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm import batches
from meterlake.session import get_shuffle_partitions

_TEXT_BYTES_PER_BUCKET = 16 * 2**20
_PACKED_COUNTS_SCHEMA = "bucket bigint, ids binary, sizes binary, shared binary"
_FIELD_DTYPES = {
    "ids": np.int64,
    "sizes": np.int32,
    "shared": np.int32,
    "owners": np.int64,
    "prints": np.uint32,
}
_NO_SIZE = -1


def count_shared(
    texts: DataFrame, hash_fn: Callable[[pa.Array], pa.ListArray]
) -> DataFrame:
    """Hash each ``text`` and count ``rows``, hash set ``size`` and ``shared`` hashes per ``id``."""
    batches.configure_python_workers(texts.sparkSession)
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = max(
        text_bytes // _TEXT_BYTES_PER_BUCKET, get_shuffle_partitions(texts.sparkSession)
    )

    def fingerprint_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            hash_sets = pa.concat_arrays(
                [hash_fn(chunk) for chunk in batches.iter_chunks(batch["text"])]
            )
            yield from _partition_fingerprints(
                batch["id"].to_numpy(), hash_sets, num_buckets
            ).to_batches()

    return (
        texts.mapInArrow(
            fingerprint_batches,
            f"{_PACKED_COUNTS_SCHEMA}, owners binary, prints binary",
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda parcels: _match_fingerprints(parcels, num_buckets),
            _PACKED_COUNTS_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(_sum_counts, "id bigint, rows bigint, size bigint, shared bigint")
    )


def _partition_fingerprints(
    ids: np.ndarray, hash_sets: pa.ListArray, num_buckets: int
) -> pa.Table:
    """Pack the initial counts and fingerprints of a batch of texts by bucket.

    Hashes shared within the batch are counted map-side and emitted once, without a text id. This
    avoids bucket skew even when a hash occurs in every text.
    """
    hashes = hash_sets.flatten().to_numpy().view(np.uint64)
    # Each key holds the bucket in its upper 32 bits and the fingerprint in its lower 32 bits.
    keys = (((hashes >> 32) * np.uint64(num_buckets)) >> 32 << 32) | (
        hashes & (2**32 - 1)
    )
    order = np.argsort(keys)
    keys = keys[order].view(np.int64)
    rows = pc.list_parent_indices(hash_sets).to_numpy()[order]
    is_shared = _is_duplicate(keys)
    sizes = pc.list_value_length(hash_sets).to_numpy()

    shared_keys = keys[is_shared & batches.is_run_start(keys)]
    # Keep each text's fingerprints adjacent in a packed row so its repeated id compresses well.
    unique_indices = np.flatnonzero(~is_shared)
    unique_indices = unique_indices[
        np.argsort((keys[unique_indices] >> 32 << 32) + rows[unique_indices])
    ]
    tables = [
        _pack_counts(
            ids, sizes, np.bincount(rows[is_shared], minlength=len(ids)), num_buckets
        ),
        _pack(
            keys[unique_indices] >> 32,
            owners=ids[rows[unique_indices]],
            prints=keys[unique_indices],
        ),
        _pack(shared_keys >> 32, prints=shared_keys),
    ]
    return pa.concat_tables(tables, promote_options="default")


def _match_fingerprints(parcels: pa.Table, num_buckets: int) -> pa.Table:
    """Forward a bucket's partial counts and append a count per text with duplicate fingerprints."""
    sorted_rows = parcels.take(pc.sort_indices(pc.is_null(parcels["owners"])))
    text_ids = _unpack(sorted_rows, "owners")
    fingerprints = _unpack(sorted_rows, "prints")
    # Sorting packed (fingerprint, index) keys is much faster than an argsort by fingerprint.
    keys = np.sort(
        fingerprints.astype(np.uint64) << 32
        | np.arange(len(fingerprints), dtype=np.uint64)
    )
    dup_indices = keys[_is_duplicate(keys >> 32)].astype(np.uint32)
    ids, shared_counts = np.unique(
        text_ids[dup_indices[dup_indices < len(text_ids)]], return_counts=True
    )
    match_counts = _pack_counts(
        ids, np.full(len(ids), _NO_SIZE), shared_counts, num_buckets
    )
    return pa.concat_tables(
        [parcels.select(match_counts.column_names).drop_null(), match_counts]
    )


def _sum_counts(parcels: pa.Table) -> pa.Table:
    ids, id_indices = np.unique(_unpack(parcels, "ids"), return_inverse=True)
    sizes = _unpack(parcels, "sizes")
    terms = {
        "rows": sizes != _NO_SIZE,
        "size": sizes.clip(0),
        "shared": _unpack(parcels, "shared"),
    }
    sums = {
        name: np.bincount(id_indices, term).astype(np.int64)
        for name, term in terms.items()
    }
    return pa.table({"id": ids, **sums})


def _pack_counts(
    ids: np.ndarray, sizes: np.ndarray, shared_counts: np.ndarray, num_buckets: int
) -> pa.Table:
    bucket_ids = (batches.mix64(ids.view(np.uint64)) % num_buckets).view(np.int64)
    order = np.argsort(bucket_ids, kind="stable")
    return _pack(
        bucket_ids[order],
        ids=ids[order],
        sizes=sizes[order],
        shared=shared_counts[order],
    )


def _pack(bucket_ids: np.ndarray, **arrays: np.ndarray) -> pa.Table:
    """Pack ``arrays`` into binary columns, with one row per run of equal ``bucket_ids``."""
    run_starts = np.flatnonzero(batches.is_run_start(bucket_ids))
    offsets = np.r_[run_starts, len(bucket_ids)]
    columns = {
        name: batches.as_binary(values.astype(_FIELD_DTYPES[name]), offsets)
        for name, values in arrays.items()
    }
    return pa.table({"bucket": bucket_ids[run_starts], **columns})


def _unpack(parcels: pa.Table, name: str) -> np.ndarray:
    return np.frombuffer(
        b"".join(parcels[name].drop_null().to_pylist()), _FIELD_DTYPES[name]
    )


def _is_duplicate(sorted_values: np.ndarray) -> np.ndarray:
    is_run_start = batches.is_run_start(sorted_values)
    return ~(is_run_start & np.roll(is_run_start, -1))
