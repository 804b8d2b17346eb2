"""Pipeline paths and options, defined in code or loaded from a TOML file."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from pathlib import Path
from typing import Any

from shelfmill.plans.spec import FillStrategy, TableSpec
from shelfmill.plans.tables import ALL_TABLES, ITEM, ITEM_WITH_CURRENT, TABLES
from shelfmill.sources.csv_files import Dialect

_REQUIRED_FOLDERS = ("source", "silver", "gold")
_OPTIONAL_FOLDERS = ("bronze", "quarantine")


@dataclass(frozen=True, kw_only=True)
class Settings:
    """Input paths, output paths and options for a pipeline run.

    Attributes:
        bronze_dir: If unset, the Bronze layer is skipped and Silver reads the sources directly.
        foreign_bronze: CSV dialect of an externally written Bronze folder. If set, Bronze is
            read-only.
        quarantine_dir: Optional folder for rows rejected by the Silver layer.
        tables: Table specs with any configured options applied.
        spark: Spark configuration, used when the CLI creates the session.
    """

    source_dir: str
    silver_dir: str
    gold_dir: str
    bronze_dir: str | None = None
    foreign_bronze: Dialect | None = None
    quarantine_dir: str | None = None
    tables: tuple[TableSpec, ...] = ALL_TABLES
    spark: Mapping[str, Any] = field(default_factory=dict)

    @property
    def own_bronze_dir(self) -> str | None:
        """The Bronze folder if this library writes it, otherwise None."""
        return None if self.foreign_bronze else self.bronze_dir

    @property
    def folders(self) -> list[str]:
        paths = (
            getattr(self, f"{name}_dir")
            for name in (*_REQUIRED_FOLDERS, *_OPTIONAL_FOLDERS)
        )
        return [folder for folder in paths if folder]


def load_settings(path: str | Path) -> Settings:
    """Load settings from a TOML file, rejecting unknown keys to catch typos."""
    config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    folders = config.get("folders", {})
    options = config.get("tables", {})
    _reject_unknown_keys(config, ("folders", "bronze", "tables", "spark"), "section")
    _reject_unknown_keys(config.get("bronze", {}), ("foreign",), "option of bronze")
    _reject_unknown_keys(folders, (*_REQUIRED_FOLDERS, *_OPTIONAL_FOLDERS), "folder")
    _reject_unknown_keys(options, tuple(TABLES), "table")
    if missing := [name for name in _REQUIRED_FOLDERS if name not in folders]:
        raise ValueError(f"missing folder: {', '.join(missing)}")
    if any(isinstance(value, dict) for value in config.get("spark", {}).values()):
        raise ValueError("the names of Spark settings must be in quotes")
    external_dialect = config.get("bronze", {}).get("foreign")
    if external_dialect and "bronze" not in folders:
        raise ValueError("missing folder: bronze")
    return Settings(
        **{f"{name}_dir": folder for name, folder in folders.items()},
        foreign_bronze=Dialect(external_dialect) if external_dialect else None,
        tables=tuple(
            _apply_table_options(spec, options.get(spec.name, {}))
            for spec in ALL_TABLES
        ),
        spark=config.get("spark", {}),
    )


def _apply_table_options(spec: TableSpec, options: Mapping[str, Any]) -> TableSpec:
    allowed = (
        ("fill", "file_limit", "keep_current")
        if spec is ITEM
        else ("fill", "file_limit")
    )
    _reject_unknown_keys(options, allowed, f"option of {spec.name}")
    return replace(
        ITEM_WITH_CURRENT if options.get("keep_current") else spec,
        fill=FillStrategy(options.get("fill", FillStrategy.ZERO)),
        file_limit=options.get("file_limit"),
    )


def _reject_unknown_keys(
    config: Mapping[str, Any], allowed: tuple[str, ...], label: str
) -> None:
    if unknown := sorted(set(config) - set(allowed)):
        raise ValueError(f"unknown {label}: {', '.join(unknown)}")
