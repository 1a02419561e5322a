"""CLI option defaults from a TOML file, so a deployment only has to configure its store and rules once."""

import tomllib
from argparse import Action, ArgumentParser
from collections.abc import Mapping, Sequence
from typing import Any


class ParserWithSettings(ArgumentParser):
    """Argument parser that takes defaults from ``settings``. Options set there are no longer required."""

    def __init__(self, *args: Any, settings: Mapping[str, Any], **kwargs: Any) -> None:
        self._settings = settings
        self.used_settings: set[str] = set()
        super().__init__(*args, **kwargs)

    def add_argument(self, *names: str, **kwargs: Any) -> Action:
        action = super().add_argument(*names, **kwargs)
        key = names[0].removeprefix("--")
        if action.option_strings and key in self._settings:
            value = self._settings[key]
            is_flag = action.nargs == 0
            if isinstance(value, bool) != is_flag or (
                action.choices and value not in action.choices
            ):
                self.error(f"the setting {key} cannot be {value!r}")
            # argparse converts and type-checks string defaults like command-line values.
            action.default, action.required = value if is_flag else str(value), False
            self.used_settings.add(key)
        return action


def add_settings_option(parser: ArgumentParser) -> None:
    """Add the ``--settings`` option to the parser."""
    parser.add_argument(
        "--settings",
        metavar="FILE",
        help="a TOML file with defaults for any options, by their names",
    )


def read_settings(argv: Sequence[str] | None) -> dict[str, Any]:
    """Load the TOML file passed to ``--settings``, or return an empty dict if the option is absent."""
    parser = ArgumentParser(prog="skyledger", add_help=False, allow_abbrev=False)
    add_settings_option(parser)
    path = parser.parse_known_args(argv)[0].settings
    if path is None:
        return {}
    try:
        with open(path, "rb") as file:
            return tomllib.load(file)
    except (OSError, tomllib.TOMLDecodeError) as error:
        parser.error(f"cannot read {path}: {error}")
