"""Business settings: country and plan tiers, feature catalog, recommended models and messages."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Row, SparkSession

from holdfast.schema import FEATURES
from holdfast.sources import defaults
from holdfast.sources.files import HadoopFiles
from holdfast.sources.small import collect_small

log = logging.getLogger(__name__)

SETTINGS_SCHEMAS = {
    "country_tiers": "country_code string, tier int",
    "plan_tiers": "subscription_plan string, tier int",
    "feature_catalog": (
        "feature string, feature_index int, value_format string, reason_template string"
    ),
    "model_picks": "pick_key string, models array<string>",
    "wordings": "wording_key string, wording string",
}
_OPTIONAL_TABLES = ("plan_tiers",)


@dataclass(frozen=True)
class Tiers:
    """Tier mappings used by features. Unlisted countries get tier 0, and unlisted plans tier 1."""

    countries: Mapping[str, int] = field(default_factory=defaults.COUNTRY_TIERS.copy)
    plans: Mapping[str, int] = field(default_factory=defaults.PLAN_TIERS.copy)

    def __post_init__(self) -> None:
        if min(self.plans.values(), default=1) < 1:
            raise ValueError(
                "plan tiers start at 1, because 0 stands for having no subscription"
            )


class CatalogEntry(NamedTuple):
    """A model feature and its reason template. Format ``none`` excludes it from reasons."""

    feature: str
    value_format: str = "none"
    reason_template: str = ""


@dataclass(frozen=True)
class Settings:
    """Settings tables loaded from a folder, with built-in defaults for missing tables.

    Each table is loaded lazily, subject to a row limit.
    """

    spark: SparkSession
    folder: str | None = None

    def _rows(self, table_name: str) -> list[Row] | None:
        if self.folder is None:
            return None
        fs = HadoopFiles(self.spark)
        path = f"{self.folder}/{table_name}.parquet"
        if fs.exists(path):
            reader = self.spark.read.schema(SETTINGS_SCHEMAS[table_name])
            return collect_small(reader.parquet(path), table_name)
        if not fs.exists(self.folder):
            raise FileNotFoundError(f"there is no settings folder {self.folder}")
        level = logging.INFO if table_name in _OPTIONAL_TABLES else logging.WARNING
        log.log(
            level, "%s has no %s.parquet; the defaults apply", self.folder, table_name
        )
        return None

    def _mapping(self, table_name: str, default: Mapping) -> dict:
        rows = self._rows(table_name)
        return dict(default if rows is None else rows)

    @cached_property
    def tiers(self) -> Tiers:
        """The country and plan tier mappings."""
        return Tiers(
            self._mapping("country_tiers", defaults.COUNTRY_TIERS),
            self._mapping("plan_tiers", defaults.PLAN_TIERS),
        )

    @cached_property
    def catalog(self) -> list[CatalogEntry]:
        """The feature catalog entries, in model input order."""
        rows = self._rows("feature_catalog")
        if rows is None:
            return [
                CatalogEntry(name, *defaults.REASON_TEMPLATES.get(name, ()))
                for name in FEATURES
            ]
        unknown = [row.feature for row in rows if row.feature not in FEATURES]
        if unknown:
            raise ValueError(
                f"feature_catalog names unknown features: {', '.join(unknown)}"
            )
        rows.sort(key=lambda row: row.feature_index)
        return [
            CatalogEntry(row.feature, row.value_format, row.reason_template)
            for row in rows
        ]

    @property
    def feature_order(self) -> list[str]:
        """The feature names, in model input order."""
        return [entry.feature for entry in self.catalog]

    @cached_property
    def model_picks(self) -> dict[str, list[str]] | None:
        """Generation models to recommend, best first, by ``goal.*``, ``role.*`` or ``fallback``.

        None if the table is missing, in which case jobs derive the lists from their own usage log.
        """
        rows = self._rows("model_picks")
        return None if rows is None else dict(rows)

    @cached_property
    def wordings(self) -> dict[str, str]:
        """Message templates by key."""
        return self._mapping("wordings", defaults.MESSAGE_TEMPLATES)
