"""Test that the CLI runs a report on a data directory and never overwrites existing output."""

import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from tests.support import load
from wearcast.llm.__main__ import main


def test_writes_report_and_refuses_to_overwrite(spark, tmp_path):
    pd.DataFrame({"page_id": [1], "url": ["u"], "html": ["<p>a &amp; b"]}).to_parquet(
        tmp_path / "pages.parquet"
    )
    arguments = ["page_texts", str(tmp_path), f"{tmp_path}/texts.parquet"]
    main(arguments)
    assert load(tmp_path, "texts").to_numpy().tolist() == [[1, "u", "a & b", 5]]
    with pytest.raises(AnalysisException, match="already exists"):
        main(arguments)
