"""Resolve layer names to workspace tables, delivered pieces or raw geometries."""

from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from hectagrid.execution import distinct_names
from hectagrid.functions.common import is_in
from hectagrid.operators import rules as rule_ops
from hectagrid.sources.journal import JournalEntry
from hectagrid.sources.workspace import SCORED, Workspace
from hectagrid.study import Study

SUMMED_COLUMNS = ("origin_layer", "square_id", "area_overlap", "feature_score")


def union_pieces(*pieces: DataFrame) -> DataFrame:
    """Union piece DataFrames, keeping only the columns that rules and roll-ups aggregate."""
    return reduce(DataFrame.union, (df.select(*SUMMED_COLUMNS) for df in pieces))


class LayerLookup:
    """Classify layer names as ``stored``, ``delivered`` or, if they have no pieces, ``shaped``.

    A layer resolves to its latest scored output, then its delivered pieces, then its geometries.
    A name that matches no layer may refer to a stored table. With ``inputs_first``, inputs take
    precedence over stored copies, so the model's results do not depend on earlier jobs.
    """

    def __init__(
        self,
        study: Study,
        workspace: Workspace,
        names: Iterable[str],
        inputs_first: bool = False,
    ) -> None:
        self._study, self._workspace = study, workspace
        entries, names = workspace.journal.entries(*SCORED), set(names)
        latest_entries = {
            entry.owner: entry for entry in entries if entry.owner in names
        }
        self.stored: dict[str, JournalEntry] = (
            {} if inputs_first else dict(latest_entries)
        )
        self.delivered = _find_existing_names(
            study.pieces, "origin_layer", names - self.stored.keys()
        )

        unresolved = names - {*self.stored, *self.delivered}
        derived = {table: entry for entry in entries for table in entry.tables}
        derived |= {
            name: entry
            for name, entry in latest_entries.items()
            if entry.basis.version is None
        }
        candidates = unresolved & derived.keys()
        self.stored |= {
            name: derived[name]
            for name in candidates - {*self._with_features(candidates)}
        }
        self.shaped = sorted(unresolved - self.stored.keys())

    def uncalculated(self) -> list[str]:
        """Return the layers that have features but no pieces."""
        return self._with_features(self.shaped)

    def require_known(self) -> None:
        """Raise ``ValueError`` if any name could not be resolved."""
        if unknown := sorted(set(self.shaped) - set(self.uncalculated())):
            raise ValueError(f"there is no layer {', '.join(unknown)}")

    def require_pieces(self) -> None:
        """Raise ``ValueError`` unless every layer is stored or delivered."""
        self.require_known()
        if self.shaped:
            raise ValueError(f"{', '.join(self.shaped)} has not been calculated yet")

    def pieces(self) -> DataFrame:
        """Combine stored and delivered layers with :func:`union_pieces`, under the requested names."""
        read_layers = self._workspace.read_layers
        dfs = [self._study.pieces_of(self.delivered)]
        if layer_entries := [
            entry for name, entry in self.stored.items() if name == entry.owner
        ]:
            dfs.append(read_layers(layer_entries))
        for name, entry in self.stored.items():
            if name != entry.owner:
                dfs.append(read_layers([entry]).withColumn("origin_layer", lit(name)))
        return union_pieces(*dfs)

    def scores(self) -> DataFrame:
        """Return each layer's per-square scores for use in intersect rules."""
        scores = rule_ops.gridded_scores(self.pieces())
        if not self.shaped:
            return scores
        features = self._study.features_of(self.shaped)
        return scores.union(rule_ops.second_layer_scores(features, self._study.grid))

    def _with_features(self, names: Collection[str]) -> list[str]:
        return (
            _find_existing_names(self._study.features, "layer_name", names)
            if names
            else []
        )


def _find_existing_names(
    rows: DataFrame, column: str, names: Collection[str]
) -> list[str]:
    return distinct_names(rows.filter(is_in(column, names)), column) if names else []
