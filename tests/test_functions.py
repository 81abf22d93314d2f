import unicodedata

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fundlake.functions.numbers import arrow_br_number, br_number, dot_decimal
from fundlake.functions.text import fold, python_fold, standardize_company_name


def _map(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r.o for r in df.select("i", fn(F.col("v")).alias("o")).orderBy("i").collect()]


def test_brazilian_numbers(spark):
    cases = {
        "1.234,56": 1234.56, "8,50%": 0.085, "-5,00": -5.0, "1.5": 15.0, "%5": 5.0, " 12 ": 12.0,
        "0,00": 0.0, ",5": 0.5, "5 %": 0.05,
        None: None, "": None, "-": None, "--": None, "N/A": None, "abc": None, "1d": None,
        "nan": None, "inf": None, "1_000": None, "- 5": None,
    }
    got = _map(spark, br_number, list(cases))
    for (raw, want), value in zip(cases.items(), got):
        assert value == pytest.approx(want) if want is not None else value is None, raw


def test_brazilian_numbers_in_a_worker(spark):
    texts = ["1.234,56", "8,50%", "-5,00", "1.5", "%5", " 12 ", ",5", "5,", "+7", "-,5%", "5 %", "\x1c3\u2003", "\u200b3", "9" * 400, "0," + "0" * 400 + "1",
             None, "", "-", "--", "N/A", "%", "1d", "nan", "inf", "1_000", "- 5", "++5", "1e5", "0x1p3", "4,9E-324", "123456789012345678,9"]
    assert arrow_br_number(pa.array(texts)).to_pylist() == _map(spark, br_number, texts)


def test_dot_decimal(spark):
    cases = {"100.5": 100.5, "-7": -7.0, " 3 ": 3.0, "x": None, "": None, "1.234,5": None, "1,5": None, None: None}
    got = _map(spark, dot_decimal, list(cases))
    for (raw, want), value in zip(cases.items(), got):
        assert value == want, raw


def test_fold_examples(spark):
    cases = {"Cotação": "cotacao", "Prejuízo Líquido": "prejuizo liquido", "Nº": "no", None: "",
             "  Div.Yield\t": "div.yield", "Cresc. Rec.5a": "cresc. rec.5a", "½ ﬁm": "12 fim"}
    assert _map(spark, fold, list(cases)) == list(cases.values())


def test_fold_matches_unicodedata_on_latin(spark):
    # every Latin-1 and Latin Extended character, alone and inside a word
    chars = [chr(c) for c in range(0x20, 0x250) if chr(c).isprintable()]
    values = chars + ["a" + c + "b" for c in chars]
    assert _map(spark, fold, values) == [python_fold(v) for v in values]


def test_company_names(spark):
    cases = {
        "Bco Alfa ON": "BANCO ALFA", "Cia. Têxtil S/A": "COMPANHIA TEXTIL",
        "Banco Safira S.A.": "BANCO FIRA", "Delta S.A": "DELTA S A", None: "", "S.A.": "S A",
        "  Gama   Logística  S.A. ": "GAMA LOGISTICA",
    }
    assert _map(spark, standardize_company_name, list(cases)) == list(cases.values())


def test_company_names_whole_words(spark):
    got = _map(spark, lambda c: standardize_company_name(c, whole_words=True), ["Banco Safira S.A.", "Bco Sao ON"])
    assert got == ["BANCO SAFIRA", "BANCO SAO"]


def test_python_fold_is_nfkd():
    assert python_fold("Ação ") == unicodedata.normalize("NFKD", "Ação").encode("ascii", "ignore").decode().lower()
