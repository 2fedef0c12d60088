"""Reference SQL for the models and reports, used to test the Spark jobs.

Each ``<name>.sql`` file holds one query in portable SQL over the raw tables
(registered as views under their table names).  Files may start with a
``-- needs: a, b`` line naming other files they use as common table
expressions; :func:`reference_sql` assembles the full statement.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _needs(text: str) -> list[str]:
    for line in text.splitlines():
        if line.startswith("-- needs:"):
            return [n.strip() for n in line[len("-- needs:"):].split(",") if n.strip()]
    return []


def available() -> list[str]:
    """Names of all reference queries."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The full reference statement for ``name`` with its dependencies inlined."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _needs(_text(n)):
            if dep not in order:
                visit(dep)
                if dep not in order:
                    order.append(dep)
    visit(name)
    body = "\n".join(line for line in _text(name).strip().rstrip(";").splitlines()
                     if not line.startswith("--"))
    if not order:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_text(dep).strip().rstrip(';')}\n)" for dep in order)
    if body.lstrip().upper().startswith("WITH "):
        return f"WITH {ctes},\n{body.lstrip()[5:]}"
    return f"WITH {ctes}\n{body}"
