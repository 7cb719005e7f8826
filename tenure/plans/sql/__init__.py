"""DuckDB-dialect SQL stating what some jobs return, used by the tests as an independent check.

``load(name)`` returns ``name.sql`` with every ``{{other}}`` placeholder replaced by
the text of ``other.sql`` in parentheses, so shared definitions are written once.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(__file__)
_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))


def load(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    return _PLACEHOLDER.sub(lambda m: "(" + load(m.group(1)) + ")", text)
