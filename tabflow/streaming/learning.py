"""Incremental feature statistics and classifier training, without rescanning historical rows."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tabflow.operators.cells import fit_cells, merge_cells, to_cells
from tabflow.operators.classifier import Classifier
from tabflow.operators.encoding import FeatureEncoder, save_statistics
from tabflow.operators.features import FeatureSpec
from tabflow.operators.statistics import aggregate_features, to_statistics
from tabflow.schema import require_columns
from tabflow.sources.scratch import stored
from tabflow.sources.tables import read_table, replace_table
from tabflow.streaming.feeds import StreamRun


def track_statistics(
    stream_df: DataFrame, spec: FeatureSpec, statistics_path: str, run: StreamRun
) -> StreamingQuery:
    """Save the means and vocabularies after each batch, for use by ``FeatureEncoder.load``.

    The state holds one count and sum per category or mean.
    """

    def write_statistics(aggregates: DataFrame, _batch_id: int) -> None:
        # Materialize so that every state partition is fully consumed once, as a state commit requires.
        save_statistics(to_statistics(stored(aggregates), spec), spec, statistics_path)

    return run.for_each_batch(
        aggregate_features(stream_df, spec), write_statistics, mode="complete"
    )


def train_classifier_incrementally(
    stream_df: DataFrame, encoder: FeatureEncoder, model_path: str, run: StreamRun
) -> StreamingQuery:
    """Train a classifier from scratch, updating and saving it after each batch of labelled rows.

    Previous rows are summarized in a table of cells. Each batch is merged into it and the classifier
    is refitted on the cells, so the result approximates a full fit regardless of arrival order.
    The table alternates between two directories, so a replayed batch starts from the same cells as
    the first attempt and is not double-counted.
    """
    spark, spec = stream_df.sparkSession, encoder.spec
    require_columns(stream_df, [spec.label, *spec.inputs], "The training feed")
    features = dict(zip(spec.features, encoder.features))

    def get_cells_path(batch_id: int) -> str:
        return f"{run.checkpoint_path}/cells/{batch_id % 2}"

    def train_on_batch(batch_df: DataFrame, batch_id: int) -> None:
        training_df = encoder.prepare(batch_df.filter(spec.is_usable()))
        cells = to_cells(training_df, features, spec.numeric_label())
        if batch_id:
            previous_cells = read_table(
                batch_df.sparkSession, get_cells_path(batch_id - 1), schema=cells.schema
            )
            cells = cells.union(previous_cells)
        merged_cells = replace_table(
            merge_cells(cells, spec.features), get_cells_path(batch_id)
        )
        Classifier(encoder, fit_cells(merged_cells, spec.features).coefficients).save(
            spark, model_path
        )

    return run.for_each_batch(stream_df, train_on_batch)
