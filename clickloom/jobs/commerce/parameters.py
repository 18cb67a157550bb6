"""Commerce task parameters, with JSON parsing and validation."""

import json
from collections.abc import Sequence
from dataclasses import dataclass, fields
from datetime import date
from typing import Any, get_args, get_origin


@dataclass(frozen=True)
class TaskParameters:
    """Session filters for a task. All bounds are inclusive, and an empty list disables its filter."""

    start_date: str
    end_date: str
    start_age: int = 20
    end_age: int = 50
    professionals: tuple[str, ...] = ()
    cities: tuple[str, ...] = ()
    sex: tuple[str, ...] = ()
    keywords: tuple[str, ...] = ()
    categories: tuple[int, ...] = ()
    page_flow: tuple[int, ...] = (1, 2, 3, 4, 5, 6, 7)

    def __post_init__(self) -> None:
        for name in ("start_date", "end_date"):
            if not _is_date(getattr(self, name)):
                raise ValueError(
                    f"{name} must be a date written yyyy-MM-dd, not {getattr(self, name)!r}"
                )
        if self.start_date > self.end_date:
            raise ValueError("start_date lies after end_date")
        if self.start_age > self.end_age:
            raise ValueError("start_age is above end_age")
        if len(self.page_flow) < 2:
            raise ValueError("page_flow needs at least two pages")

    @classmethod
    def from_json(cls, text: str, required: Sequence[str] = ()) -> "TaskParameters":
        """Parse parameters from a JSON object. List fields also accept comma-separated strings.

        Raises ``ValueError`` if a date or ``required`` field is missing, or if a field is unknown or invalid.
        """
        try:
            raw_params = json.loads(text)
        except json.JSONDecodeError as error:
            raise ValueError(f"the parameters are no valid JSON: {error}") from error
        if not isinstance(raw_params, dict):
            raise ValueError("the parameters must be a JSON object")
        field_types = {field.name: field.type for field in fields(cls)}
        if unknown := sorted(raw_params.keys() - field_types.keys()):
            raise ValueError(f"unknown parameters: {', '.join(unknown)}")
        if missing := [
            name
            for name in ("start_date", "end_date", *required)
            if name not in raw_params
        ]:
            raise ValueError(f"missing parameters: {', '.join(missing)}")
        return cls(
            **{
                name: _convert(name, value, field_types[name])
                for name, value in raw_params.items()
            }
        )


def _is_date(text: str) -> bool:
    try:
        return date.fromisoformat(text).isoformat() == text
    except ValueError:
        return False


def _convert(name: str, value: Any, target_type: type) -> Any:
    if get_origin(target_type) is tuple:
        items = (
            [token for token in value.split(",") if token]
            if isinstance(value, str)
            else value
        )
        if isinstance(items, list):
            return tuple(
                _convert(name, item, get_args(target_type)[0]) for item in items
            )
    elif type(value) is target_type:
        return value
    elif target_type is int and isinstance(value, str) and value.strip().isdecimal():
        return int(value)
    raise ValueError(f"cannot read {value!r} in {name}")
