"""The scoring model: categories, their member layers, and each layer's scoring rules."""

from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from hectagrid.execution import collect_bounded, run_concurrently, create_local_df

OUTPUT_SUFFIX = "_cells"


@dataclass(frozen=True)
class Rule:
    """A weighted scoring rule for a layer. The weight is a percentage and may be negative."""

    layer: str
    kind: str
    weight: float | None = 100.0
    second_layer: str | None = None


@dataclass
class Category:
    """The merged configuration for one category name."""

    included: bool = False
    layers: set[str] = field(default_factory=set)
    tables: set[str] = field(default_factory=set)


@dataclass(frozen=True)
class Model:
    """The four model tables and the lookups that jobs derive from them.

    The model is configuration data. Each lookup is collected to the driver once, with a size
    check, so anything derived from it is safe to broadcast.
    """

    category_rows: DataFrame
    definitions: DataFrame
    definition_rules: DataFrame
    rule_kinds: DataFrame

    def load(self) -> None:
        """Eagerly collect all lookups in parallel instead of lazily on first access."""
        run_concurrently(
            self.definitions.sparkSession,
            lambda: self.categories,
            lambda: self.rules,
            lambda: self._layer_tables,
        )

    @cached_property
    def categories(self) -> dict[str, Category]:
        """Categories keyed by name. Duplicate names and memberships are merged."""
        memberships = self.definitions.selectExpr("category_id AS id", "layer_name")
        categories: dict[str, Category] = {}
        for row in collect_bounded(
            self.category_rows.join(memberships, "id", "left"), "memberships"
        ):
            category = categories.setdefault(row.category_name, Category())
            category.included |= bool(row.include_in_all_categories)
            category.tables.add(row.category_output_layer_name)
            if row.layer_name is not None:
                category.layers.add(row.layer_name)
        return dict(sorted(categories.items()))

    @property
    def included(self) -> list[str]:
        """Names of the categories included in the combined map."""
        return [name for name, category in self.categories.items() if category.included]

    @cached_property
    def rules(self) -> list[Rule]:
        """All layer rules across all categories. Duplicate rows are preserved."""
        layers = self.definitions.selectExpr(
            "id AS category_definition_id", "layer_name"
        )
        kinds = self.rule_kinds.selectExpr("id AS rules_id", "rule_name")
        rules = (
            self.definition_rules.join(layers, "category_definition_id")
            .join(kinds, "rules_id")
            .select("layer_name", "rule_name", "rule_argument1", "rule_argument2")
        )
        return sorted((Rule(*row) for row in collect_bounded(rules, "rules")), key=repr)

    def rules_of(self, layers: Iterable[str]) -> list[Rule]:
        """Return the rules for the given layers."""
        layer_names = set(layers)
        return [rule for rule in self.rules if rule.layer in layer_names]

    def layers_of(self, *categories: str) -> list[str]:
        """Return the distinct layers in the given categories, ignoring unknown categories."""
        layer_sets = (
            self.categories.get(name, Category()).layers for name in categories
        )
        return sorted(set().union(*layer_sets))

    def memberships(self, categories: Iterable[str]) -> DataFrame:
        """Return (``category_name``, ``origin_layer``) pairs with a broadcast hint."""
        pairs = [
            (name, layer) for name in set(categories) for layer in self.layers_of(name)
        ]
        schema = "category_name string, origin_layer string"
        return broadcast(
            create_local_df(self.definitions.sparkSession, sorted(pairs), schema)
        )

    def category_outputs(self, categories: Iterable[str]) -> dict[str, list[str]]:
        """Map each category to its output tables. Unknown categories use their own name."""
        return {
            name: sorted(self.categories.get(name, Category()).tables) or [name]
            for name in categories
        }

    def layer_outputs(self, layers: Iterable[str]) -> dict[str, list[str]]:
        """Map each layer to its output tables. Undefined layers use the default table name."""
        return {
            layer: sorted(self._layer_tables.get(layer, default))
            for layer, default in default_outputs(layers).items()
        }

    @cached_property
    def _layer_tables(self) -> dict[str, set[str]]:
        tables: dict[str, set[str]] = {}
        outputs = self.definitions.select("layer_name", "output_layer_name")
        for layer, table in collect_bounded(outputs, "definitions"):
            tables.setdefault(layer, set()).add(table)
        return tables


def default_outputs(layers: Iterable[str]) -> dict[str, list[str]]:
    """Map each layer to a single output table: the layer name plus ``OUTPUT_SUFFIX``."""
    return {layer: [layer + OUTPUT_SUFFIX] for layer in layers}
