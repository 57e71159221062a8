import re
from pathlib import Path

from tests.comparison import assert_rows_equal

README = Path(__file__).parent.parent / "README.md"


def test_readme_examples_produce_expected_results(spark, odd_dir, tmp_path):
    for day, amount in (("02", 10.0), ("03", 12.5)):
        csv_path = (
            tmp_path / f"landing/shop/orders/year=2024/month=01/day={day}/orders.csv"
        )
        csv_path.parent.mkdir(parents=True)
        csv_path.write_text(f"Order No,ordered,amount\n1,2023-12-31,{amount}\n")
    namespace = {"spark": spark, "lake": str(tmp_path), "data_dir": odd_dir}
    for example in re.findall(
        r"```python\n(.*?)```", README.read_text(encoding="utf-8"), re.DOTALL
    ):
        exec(example, namespace)
    assert_rows_equal(
        namespace["current"].read().select("order_no", "year", "amount"),
        [(1, 2023, 12.5)],
    )
    assert_rows_equal(
        namespace["report"].sources.select("source", "n_items"),
        [("east", 4), ("west", 4)],
    )
    assert namespace["landed"].read().count() == 4
