"""Pack many small records into a single row to reduce shuffle overhead.

A corpus has hundreds of words per document, and the overhead of shuffling one row per word far exceeds the
size of the word. Each task therefore packs all its records for a shard into one row of flat arrays.
"""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

from langcensus.llm.arrays import as_binary, from_binary, find_runs
from langcensus.session import pickle_module_by_value

pickle_module_by_value(__name__)


class PacketCodec:
    """Pack and unpack records with the given field names and dtypes. The first field is run-length encoded."""

    def __init__(self, **fields: DTypeLike):
        self.lead, *self.others = fields
        self.types = fields | {"run": np.uint32}
        self.schema = ", ".join(
            ["shard int", *(f"{name} binary" for name in self.types)]
        )

    def pack(self, shard: np.ndarray, **fields: np.ndarray) -> pa.RecordBatch:
        """Pack the records into one row per non-empty ``shard``."""
        order = np.argsort(
            shard.astype(np.min_scalar_type(shard.max(initial=0))), kind="stable"
        )
        shard = shard[order].astype(np.int32)
        fields = {
            name: values.astype(self.types[name], copy=False)[order]
            for name, values in fields.items()
        }
        shard_starts, shard_sizes = find_runs(shard)
        run_starts, run_lengths = find_runs(shard, fields[self.lead])
        _, run_counts = find_runs(shard[run_starts])
        return pa.record_batch(
            {
                "shard": shard[shard_starts],
                self.lead: as_binary(fields[self.lead][run_starts], run_counts),
                **{name: as_binary(fields[name], shard_sizes) for name in self.others},
                "run": as_binary(run_lengths.astype(np.uint32), run_counts),
            }
        )

    def unpack(self, packets: pa.Table | pa.RecordBatch) -> SimpleNamespace:
        """Unpack the records of all rows into one array per field."""
        fields = {
            name: from_binary(packets[name])[0].view(dtype)
            for name, dtype in self.types.items()
        }
        fields[self.lead] = np.repeat(fields[self.lead], fields.pop("run"))
        return SimpleNamespace(**fields)
