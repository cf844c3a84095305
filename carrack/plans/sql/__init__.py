"""Reference SQL of queries whose result SQL can state exactly.

Each ``.sql`` file computes one query over views named like the landed
tables, in DuckDB's dialect; ``@@name@@`` includes another file's text (a
shared prefix of common table expressions).  Tests run them next to the
Spark jobs and compare results.
"""

from __future__ import annotations

import os
import re

_DIR = os.path.dirname(__file__)
_INCLUDE = re.compile(r"@@([a-z0-9_]+)@@")


def load(name: str) -> str:
    with open(os.path.join(_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    return _INCLUDE.sub(lambda m: load(m.group(1)).rstrip(), text)


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_DIR) if f.endswith(".sql"))
