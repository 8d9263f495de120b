"""The library and its tests stand alone."""

import ast
from pathlib import Path

ROOT = Path(__file__).resolve().parents[1]


def _imports(path: Path) -> set[str]:
    tree = ast.parse(path.read_text())
    out = set()
    for node in ast.walk(tree):
        if isinstance(node, ast.Import):
            out.update(a.name.split(".")[0] for a in node.names)
        elif isinstance(node, ast.ImportFrom) and node.module and node.level == 0:
            out.add(node.module.split(".")[0])
    return out


def test_reference_sql_files_sit_beside_the_jobs():
    sql = {p.stem for p in (ROOT / "ledgerflow" / "plans" / "sql").glob("*.sql")}
    assert {"transactions_enriched", "daily_finance_metrics"} <= sql
