"""The jobs' results stated a second time, in DuckDB SQL, so that tests can compare the two.

Each statement is a ``.sql`` file beside the job's code, named for what it computes. It reads the
raw tables under their own names, and other statements under the names of their files.
"""

import re
from pathlib import Path

import shelfmill

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


class Statements:
    """The statements of the library, and those found below any further folders."""

    def __init__(self, *further_folders: Path) -> None:
        folders = (Path(shelfmill.__file__).parent, *further_folders)
        self._files = {
            file.stem: file for folder in folders for file in folder.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def sql(self, name: str) -> str:
        """One self-contained query, with the statements it builds on as common tables."""
        parts: dict[str, str] = {}
        self._gather(name, parts)
        tables = ",\n".join(f"{part} AS (\n{text})" for part, text in parts.items())
        return f"WITH {tables}\nSELECT * FROM {name}"

    def _gather(self, name: str, parts: dict[str, str]) -> None:
        text = self._files[name].read_text(encoding="utf-8")
        for table in _TABLE_NAME.findall(text):
            if table in self and table not in parts:
                self._gather(table, parts)
        parts[name] = text
