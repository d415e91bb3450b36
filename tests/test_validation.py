"""Contract validation on small hand-built rows, including odd ones."""

import datetime as dt

from indicalake.operators.validation import validate_assessments, validate_events

UF = [("SP", 35, "São Paulo", "Sudeste"), ("RJ", 33, "Rio de Janeiro", "Sudeste")]
MUN = [("3500105", "A", "SP", 1000, 500.0, 0.7), ("0012345", "B", "RJ", 10, 1.0, 0.5)]
FILES = [("f_pct", "s", "percentual", dt.datetime(2025, 1, 1), 3, 10),
         ("f_frac", "s", "fracao", dt.datetime(2025, 2, 1), 3, 10),
         ("f_none", "s", None, dt.datetime(2025, 3, 1), 3, 10)]


def _dims(spark):
    uf = spark.createDataFrame(UF, "sigla_uf string, codigo_uf int, nome string, regiao string")
    mun = spark.createDataFrame(MUN, "id_municipio string, nome string, sigla_uf string, "
                                     "populacao long, renda_per_capita double, idhm double")
    arq = spark.createDataFrame(FILES, "arquivo string, sistema string, unidade_taxa string, "
                                       "recebido_em timestamp, linhas_declaradas long, tamanho_bytes long")
    return uf, mun, arq


def _assess(spark, rows):
    full = [(i, f, i + 2, *r) for i, (f, *r) in enumerate(rows)]
    return spark.createDataFrame(full, "seq long, arquivo string, linha long, ano string, "
                                       "sigla_uf string, id_municipio string, rede string, "
                                       "media_portugues string, taxa_alfabetizacao string")


def test_assessment_rules(spark):
    uf, mun, arq = _dims(spark)
    rows = [
        ("f_pct", " 2023", " sp ", "3500105", "3", "743", "81.25"),      # repairable padding
        ("f_frac", "2023", "SP\n", "3500105", "3", None, "0.5"),         # newline in state
        ("f_frac", "2023.0", "SP", "12345", "3.0", "742.99", "1"),       # bad year and network
        ("f_frac", "2023", "SP", "123456789", "9", "NaN", "1.0001"),    # too long, bad values
        ("f_none", "2023", "SP", "3500105", "0", "700,5", "0.3"),        # no unit, comma decimal
        ("f_none", "2023", "RJ", "12345", "5", None, None),              # NULL measures are fine
        ("missing", "ND", "XX", "", "x", None, "0.2"),                   # file not in the manifest
        ("f_frac", "2023", "SP", "7654321", "2", None, None),             # unknown municipality
    ]
    out = {r["seq"]: r for r in validate_assessments(_assess(spark, rows), arq, uf, mun).collect()}
    assert out[0]["failures"] == [] and out[0]["sigla_uf"] == "SP" and out[0]["ano"] == 2023
    assert out[0]["taxa_alfabetizacao"] == 0.8125 and out[0]["media_portugues"] == 743.0
    assert out[1]["failures"] == ["state"] and out[1]["sigla_uf"] is None
    assert out[2]["failures"] == ["year", "network"] and out[2]["id_municipio"] == "0012345"
    assert out[3]["failures"] == ["municipality_format", "network", "score", "rate"]
    assert out[4]["failures"] == ["score", "unit"] and out[4]["taxa_alfabetizacao"] is None
    assert out[5]["failures"] == [] and out[5]["id_municipio"] == "0012345"
    assert out[6]["failures"] == ["year", "state", "municipality_format", "network", "unit"]
    assert out[7]["failures"] == ["municipality_unknown"] and out[7]["id_municipio"] is None
    assert [out[i]["valido"] for i in range(8)] == [True] + [False] * 4 + [True, False, False]


def _events(spark, payloads, arrival=dt.datetime(2025, 1, 1, 12, 0)):
    rows = [(i, "landing/x.json", arrival, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "seq long, arquivo string, chegada timestamp, payload string")


GOOD = ('{"event_id":"6CFBF7E6-9940-4c52-aeb9-1fb670e4fd5c","event_time":"2025-01-01T11:00:00Z",'
        '"schema_version":"1.0","ano":2025,"sigla_uf":" sp ","id_municipio":"3500105","rede":3,'
        '"taxa_alfabetizacao":0.8125,"source":"coletor"}')


def test_event_rules(spark):
    uf, mun, _ = _dims(spark)
    payloads = [
        GOOD,
        GOOD[:60],                                                             # truncated line
        GOOD.replace('"ano":2025', '"ano":"2025"'),                            # quoted number
        GOOD.replace("11:00:00Z", "12:06:00Z"),                                # six minutes ahead
        GOOD.replace("11:00:00Z", "08:00:00.123456-03:00"),                    # offset, micros
        GOOD.replace('"rede":3', '"rede":null').replace('"1.0"', '"2.0"'),     # null and version
        GOOD.replace("0.8125", "81.25").replace('"coletor"', '"  "'),          # percent, blank
        "[1, 2]",                                                              # not an object
    ]
    out = {r["seq"]: r for r in validate_events(_events(spark, payloads), uf, mun).collect()}
    assert out[0]["failures"] == [] and out[0]["sigla_uf"] == "SP" and out[0]["rede"] == 3
    assert out[0]["event_id"] == "6CFBF7E6-9940-4c52-aeb9-1fb670e4fd5c"
    assert out[1]["failures"] == ["json"] and out[1]["event_id"] is None
    assert out[2]["failures"] == ["year"]
    assert out[3]["failures"] == ["future"] and out[3]["event_time"] is None
    assert out[4]["failures"] == [] and out[4]["event_time"] == dt.datetime(2025, 1, 1, 11, 0, 0, 123456)
    assert out[5]["failures"] == ["version", "network"]
    assert out[6]["failures"] == ["rate", "source"]
    assert out[7]["failures"] == ["json"]
