"""Incremental updates of the drift monitor's batch samples and pair scores."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tabloop.domain import FLOW_FEATURES
from tabloop.ml.batch_comparison import pair_accuracies
from tabloop.operators.frames import checkpoint
from tabloop.operators.joins import LookupTable
from tabloop.operators.pairing import batch_sampling_hash, sample_batches, sample_pairs
from tabloop.plans.drift import VERSION_KEYS
from tabloop.sources.outputs import VersionedTable

_SAMPLE_MEMBER_SCHEMA = "prob_id string, captured_version string, batch_id string"
_PAIR_KEY_COLUMNS = [*VERSION_KEYS, "batch_a", "batch_b", "stamp_a", "stamp_b"]


def stream_sample_updates(rows: DataFrame, size: int, seed: int) -> DataFrame:
    """From a file stream, emit a version's full sample of batches whenever a sampled batch receives rows.

    The streaming state is a bottom-k sample: the ``size`` batches with the lowest sampling hash (``ticket``). An
    excluded batch can never enter the sample later, so its rows produce no output. ``stamp`` is a batch's running
    row count, and ``files`` lists the files that added rows to it in this micro-batch. Only the id columns are read.
    """

    def sample_partition(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bottom_k = []
        for pdf in pdfs:
            counts = (
                pd.concat([*bottom_k, pdf.assign(n_rows=1)])
                .groupby(list(pdf.columns), as_index=False)
                .sum()
            )
            bottom_k = [
                counts[
                    counts.groupby(list(VERSION_KEYS)).ticket.rank(method="dense")
                    <= size
                ]
            ]
        yield from bottom_k

    def update_sample_state(
        version: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        state_entries = zip(*state.get) if state.exists else ()
        sample = {
            (sampling_hash, batch_id): [n_rows, []]
            for sampling_hash, batch_id, n_rows in state_entries
        }
        for pdf in pdfs:
            for row in pdf.itertuples():
                entry = sample.setdefault((row.ticket, row.batch_id), [0, []])
                entry[0] += row.n_rows
                entry[1].append(row.file)
            sample = dict(sorted(sample.items())[:size])
        (sampling_hashes, batch_ids), (row_counts, files) = zip(*sample), zip(
            *sample.values()
        )
        if any(files):
            state.update((list(sampling_hashes), list(batch_ids), list(row_counts)))
            yield pd.DataFrame(
                dict(
                    zip(VERSION_KEYS, version),
                    batch_id=batch_ids,
                    stamp=row_counts,
                    files=files,
                )
            )

    hash_and_file_cols = batch_sampling_hash(VERSION_KEYS, seed).alias("ticket"), F.col(
        "_metadata.file_path"
    ).alias("file")
    ids_df = rows.select(*VERSION_KEYS, "batch_id", *hash_and_file_cols).dropna()
    candidates_df = ids_df.mapInPandas(
        sample_partition,
        f"{_SAMPLE_MEMBER_SCHEMA}, ticket long, file string, n_rows long",
    )
    return candidates_df.groupBy(*VERSION_KEYS).applyInPandasWithState(
        update_sample_state,
        outputStructType=f"{_SAMPLE_MEMBER_SCHEMA}, stamp long, files array<string>",
        stateStructType="tickets array<long>, batch_ids array<string>, sizes array<long>",
        outputMode="update",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )


@dataclass(frozen=True)
class PairScoreStore:
    """Stores the scores of each version's sampled batch pairs. A pair is refitted only if one of its batches has changed.

    Rows are matched to a batch on the batch id and the ``groups`` columns.
    """

    table: VersionedTable
    sample_size: int
    partners: int
    seed: int
    max_fit_rows: int | None
    groups: Sequence[str] = VERSION_KEYS

    def _pairs(self, members: DataFrame) -> DataFrame:
        join_keys = [*VERSION_KEYS, "batch_id"]
        sampled_keys = LookupTable.of(
            sample_batches(members, VERSION_KEYS, self.sample_size, self.seed).select(
                *join_keys
            )
        )
        sample_df = checkpoint(
            sampled_keys.join(
                members.select(*join_keys, "stamp"), join_keys, "left_semi"
            )
        )
        pairs_df = sample_pairs(
            sample_df, VERSION_KEYS, self.sample_size, self.partners, self.seed
        )
        for side in "ab":
            pairs_df = pairs_df.join(
                sample_df.toDF(*VERSION_KEYS, f"batch_{side}", f"stamp_{side}"),
                [*VERSION_KEYS, f"batch_{side}"],
            )
        return pairs_df

    def _fitted(
        self, pairs_df: DataFrame, load_rows: Callable[[LookupTable], DataFrame]
    ) -> DataFrame:
        batches_df = pairs_df.select(
            "prob_id", F.explode(F.array("batch_a", "batch_b")).alias("batch_id")
        )
        rows = load_rows(LookupTable.stored(batches_df))
        pairs_df = pairs_df.select(*_PAIR_KEY_COLUMNS, "partner_no")
        return pair_accuracies(
            rows,
            pairs_df,
            FLOW_FEATURES,
            self.groups,
            self.seed,
            max_fit_rows=self.max_fit_rows,
        )

    def refresh(
        self,
        versions: LookupTable,
        members: DataFrame,
        load_rows: Callable[[LookupTable], DataFrame],
    ) -> None:
        """Replace the scores of the given ``versions``. This operation is idempotent.

        ``members`` lists batches with their version and a ``stamp`` that changes whenever their rows do.
        ``load_rows`` must return the rows of the requested batches, and may include others.
        """
        pairs_df = self._pairs(
            versions.matching(members, VERSION_KEYS, prune_by="captured_version")
        )
        if not self.table.exists():
            self.table.replace(self._fitted(checkpoint(pairs_df), load_rows))
            return
        pairs_df = checkpoint(
            pairs_df.join(
                self.table.read().drop("partner_no"), _PAIR_KEY_COLUMNS, "left"
            )
        )
        scored_df = pairs_df.where("n_rows is not null")
        unscored_df = pairs_df.where("n_rows is null")
        self.table.swap(
            versions,
            (
                scored_df
                if unscored_df.isEmpty()
                else scored_df.unionByName(self._fitted(unscored_df, load_rows))
            ),
        )

    def read(self) -> DataFrame:
        metric_cols = "n_rows", "n_valid", "majority_share", "accuracy"
        return self.table.read().select(
            *VERSION_KEYS, "batch_a", "partner_no", "batch_b", *metric_cols
        )
