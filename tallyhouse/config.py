"""YAML configuration for each feed's source path and header mapping."""

from __future__ import annotations

from dataclasses import dataclass, field
from pathlib import Path

import yaml

from tallyhouse.feeds import FEEDS, HeaderMap, resolve_feeds

_EXTRACT_SUFFIXES = (".parquet", ".csv")


@dataclass(frozen=True)
class Config:
    """Source paths and header mappings for the feeds.

    Attributes:
        sources: Feed -> a file, folder or glob pattern on any storage accessible to Spark.
        header_map: Feed -> sheet header -> staging column. Omitted feeds use their default headers.
    """

    sources: dict[str, str] = field(default_factory=dict)
    header_map: HeaderMap = field(default_factory=dict)

    @classmethod
    def load(cls, path: str | Path) -> Config:
        """Read ``sources.local_files`` and ``columns`` from a YAML file. Other sections are ignored."""
        raw_config = yaml.safe_load(Path(path).read_text(encoding="utf-8")) or {}
        config = cls(
            (raw_config.get("sources") or {}).get("local_files") or {},
            raw_config.get("columns") or {},
        )
        resolve_feeds(config.header_map)
        return config

    def delivers_extracts(self) -> bool:
        """Return whether the sources are bulk extracts ('.parquet' or '.csv') rather than workbooks.

        Every feed must have a source.
        """
        missing_feeds = [feed.name for feed in FEEDS if not self.sources.get(feed.name)]
        if missing_feeds:
            raise ValueError(
                f"No source is given for feed {', '.join(map(repr, missing_feeds))}"
            )
        extract_flags = {
            self.sources[feed.name].endswith(_EXTRACT_SUFFIXES) for feed in FEEDS
        }
        if len(extract_flags) > 1:
            raise ValueError("The three sources must be all workbooks or all extracts")
        return extract_flags.pop()
