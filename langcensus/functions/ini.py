"""Column functions that read INI documents, in the dialect of Python's ``configparser``.

Section names keep their case and keys are lower-cased. A key ends at the first ``=`` or ``:``.
Lines indented deeper than their key continue its value. Comments are whole lines. Every section
inherits from ``[DEFAULT]``. In a value, ``%%`` stands for ``%`` and ``%(key)s`` for another value.

What a line means depends on the lines before it, which built-in functions can only follow with
repeated regular expressions. One pass in Python over Arrow batches is more than twice as fast as
that, and several times as fast as ``configparser`` itself.
"""

import re
from collections.abc import Callable, Mapping
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from langcensus.functions.columns import ColumnLike, as_column
from langcensus.session import pickle_module_by_value

pickle_module_by_value(__name__)

# A value is unreadable if this many references in a row lead to one that still has a percent sign.
MAX_INTERPOLATION_DEPTH = 10

# References to references grow exponentially. A document that they blow up by more characters than
# this is reported as malformed before its values are built.
MAX_EXPANSION = 100_000_000

_KEY_AND_VALUE = re.compile(r"([^=:]+)[=:](.*)")
_PERCENT_SIGN = re.compile(r"%(?:(%)|\(([^)]+)\)s)?")

_FIELD = pa.struct(
    [(name, pa.string()) for name in ("section", "field", "raw_value", "value")]
)


class MalformedIniError(ValueError):
    """The text is no INI document; the message says why."""


def parse_ini_fields(content: ColumnLike) -> Column:
    """A struct of a document's ``fields`` and the ``error`` that makes it malformed, if any.

    Each field has its ``section``, its key as ``field``, its ``raw_value``, and its ``value`` with
    percent signs resolved, which is null if it is unreadable. Null content is an empty document.
    """

    def describe(sections: dict[str, dict[str, str]]) -> dict:
        resolver = _InterpolationResolver(sections)
        keys = (
            (name, key, raw)
            for name, section in sections.items()
            for key, raw in section.items()
        )
        return {
            "fields": [
                (name, key, raw, resolver.value(name, key)) for name, key, raw in keys
            ]
        }

    return _apply_ini_udf(content, describe, {"fields": pa.list_(_FIELD)})


def extract_ini_values(
    content: ColumnLike, wanted: Mapping[str, tuple[str, str]]
) -> Column:
    """A struct with one field per ``wanted`` section and key, null if that is absent or unreadable.

    It also lists the ``unreadable`` ones of those fields and the names of all ``sections``, and
    gives the ``error`` of a malformed document. Nothing else crosses back to the JVM.
    """

    def describe(sections: dict[str, dict[str, str]]) -> dict:
        resolver = _InterpolationResolver(sections)
        present = {
            name: (section, key)
            for name, (section, key) in wanted.items()
            if key in sections.get(section, ())
        }
        found = {name: resolver.value(*place) for name, place in present.items()}
        return {
            **found,
            "unreadable": [name for name in found if found[name] is None],
            "sections": list(sections),
        }

    names = pa.list_(pa.string())
    return _apply_ini_udf(
        content,
        describe,
        {**dict.fromkeys(wanted, pa.string()), "unreadable": names, "sections": names},
    )


def _apply_ini_udf(
    content: ColumnLike,
    describe: Callable[[dict], dict],
    fields: dict[str, pa.DataType],
) -> Column:
    result = pa.struct({"error": pa.string(), **fields})

    def read_one(document: bytes | None) -> dict:
        try:
            return describe(_parse_sections((document or b"").decode()))
        except UnicodeDecodeError:
            return {"error": "not UTF-8"}
        except MalformedIniError as error:
            return {"error": str(error)}

    def read_ini(documents: pa.Array) -> pa.Array:
        return pa.array(
            map(read_one, documents.to_pylist()), result, size=len(documents)
        )

    return arrow_udf(read_ini, from_arrow_type(result))(
        as_column(content).cast("binary")
    )


def _parse_sections(content: str) -> dict[str, dict[str, str]]:
    """The raw values of each section by key, with those that it inherits."""
    sections: dict[str, dict[str, list[str]]] = {"DEFAULT": {}}
    section, value, key_indent = None, None, 0
    for line in content.replace("\r\n", "\n").replace("\r", "\n").split("\n"):
        text = line.strip()
        if text.startswith(("#", ";")):
            continue
        indent = len(line) - len(line.lstrip())
        if value is not None and (not text or indent > key_indent):
            value.append(text)
        elif not text:
            continue
        elif text[0] == "[" and (name := text[1:].rpartition("]")[0]):
            if name in sections and name != "DEFAULT":
                raise MalformedIniError("repeated section")
            section = sections.setdefault(name, {})
            value = None
        elif section is None:
            raise MalformedIniError("text before the first section")
        elif not (pair := _KEY_AND_VALUE.match(text)):
            raise MalformedIniError("line without key or separator")
        elif (key := pair[1].rstrip().lower()) in section:
            raise MalformedIniError("repeated key")
        else:
            value = section.setdefault(key, [pair[2].lstrip()])
            key_indent = indent
    defaults = sections.pop("DEFAULT")
    return {
        name: {
            key: "\n".join(lines).rstrip() for key, lines in (defaults | own).items()
        }
        for name, own in sections.items()
    }


class _InterpolationResolver:
    """Resolves the percent signs of one document, for just the values that are asked for."""

    def __init__(self, sections: dict[str, dict[str, str]]):
        self._sections = sections
        self._allowance = MAX_EXPANSION
        self._resolved: dict[tuple[str, str, int], str | None] = {}

    def value(
        self, section: str, key: str, links: int = MAX_INTERPOLATION_DEPTH
    ) -> str | None:
        """None if the value is absent, has a stray ``%``, or points to one that is unreadable or too far away."""
        raw = self._sections.get(section, {}).get(key)
        if raw is None or "%" not in raw:
            return raw
        if (section, key, links) not in self._resolved:
            self._resolved[section, key, links] = (
                self._expand(section, raw, links) if links else None
            )
        return self._resolved[section, key, links]

    def _expand(self, section: str, raw: str, links: int) -> str | None:
        pieces = _PERCENT_SIGN.split(raw)
        signs = zip(pieces[1::3], pieces[2::3])
        meanings = [
            percent or key and self.value(section, key.lower(), links - 1)
            for percent, key in signs
        ]
        if None in meanings:
            return None
        self._allowance -= sum(map(len, meanings)) - len(raw)
        if self._allowance < 0:
            raise MalformedIniError(f"references add over {MAX_EXPANSION} characters")
        return "".join(chain.from_iterable(zip(pieces[::3], [*meanings, ""])))
