from __future__ import annotations

import json

from eventweir.llm.__main__ import main
from tests.llm.corpus import make_documents_df


def test_query_writes_result_and_output_files(spark, tmp_path, capsys):
    make_documents_df(spark, [(1, "one"), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(["token_records", str(tmp_path), str(tmp_path / "out")])
    assert json.loads(capsys.readouterr().out) == {"rows": 2}
    assert spark.read.parquet(str(tmp_path / "out/result")).count() == 2
    assert list((tmp_path / "out/files").glob("*.records"))
