"""Queries over the documents and pages tables against the SQL that states their results."""

from __future__ import annotations

import duckdb
import pytest

from marketbars.llm.exact_dedup import DOCUMENT_COPIES_SQL, document_copies
from marketbars.llm.url_rules import PAGE_VERDICTS_SQL, page_verdicts


@pytest.mark.parametrize("query, table, sql", [(document_copies, "documents", DOCUMENT_COPIES_SQL),
                                               (page_verdicts, "pages", PAGE_VERDICTS_SQL)])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_query_gives_what_its_statement_says(spark, request, folder, query, table, sql):
    data_dir = request.getfixturevalue(folder)
    found = query(spark, data_dir)
    with duckdb.connect() as con:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'")
        names = ", ".join(found.columns)
        want = con.execute(f"SELECT {names} FROM ({sql})").fetchall()
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, want))
