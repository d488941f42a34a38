"""The medallion steps on a hand-made CSV with every edge case.

The rows are invented for the test: spelling variants, a zero, a negative,
unreadable values, a malformed year and an empty name.
"""

import pytest
from almanac.operators.silver import normalise_headers, rename_columns

EDGE_CSV = '''Ano,UF,Nome do Município,"Valor adicionado bruto da Agropecuária, "
2010,AA,"  São João ",100
2010,BB,são joão,50
2011,AA,São João,300
2013,AA,São João,150
2010,AA,Óleo,0
2011,AA,Óleo,40
2012,AA,Óleo,-5
2013,AA,Óleo,150
2010,AA,Zebu,n/d
2011,AA,Zebu,
2012,AA,Zebu,"1,5"
2013,AA,Zebu,10
2010,AA,,7
x,AA,Zebu,5
'''

SILVER = {
    ("SÃO JOÃO", 2010): 150.0, ("SÃO JOÃO", 2011): 300.0, ("SÃO JOÃO", 2013): 150.0,
    ("ÓLEO", 2010): 0.0, ("ÓLEO", 2011): 40.0, ("ÓLEO", 2013): 150.0,
    ("ZEBU", None): 5.0, ("ZEBU", 2013): 10.0, (None, 2010): 7.0,
}


def test_header_collision_and_missing_columns(spark):
    df = spark.createDataFrame([(1, 2)], "`A b` int, `a_b` int")
    with pytest.raises(ValueError, match="collision"):
        normalise_headers(df)
    with pytest.raises(ValueError, match="missing"):
        rename_columns(spark.createDataFrame([(1,)], "ano int"), {"nome": "municipality_name"})
