"""Reference SQL definitions of the jobs, used to validate their results against a second engine.

Each ``sql/<name>.sql`` file next to a job holds one DuckDB query over the input tables, written for
clarity rather than scale. A ``$other`` placeholder expands to another definition as a subquery, and
``$year`` and ``$last_month`` expand to the run settings.
"""

from pathlib import Path
from string import Template

from tieout.settings import FULL_YEAR, Settings

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
DEFINITION_NAMES = frozenset(_SQL_FILES)


def load_definition(name: str, settings: Settings = FULL_YEAR) -> str:
    """Return a definition's SQL with all placeholders expanded recursively."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    substitutions = {"year": settings.year, "last_month": settings.last_month}
    for identifier in template.get_identifiers():
        if identifier not in substitutions:
            substitutions[identifier] = f"(\n{load_definition(identifier, settings)})"
    return template.substitute(substitutions)
