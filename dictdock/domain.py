"""Dictionary tables that specific reports reference by name. All others are processed generically by schema."""

AGREEMENT_TABLE = "x008"
COEFFICIENT_TABLE = "kdg"
DIAGNOSIS_TABLE = "mkb"
FACTOR_TABLE = "ksl"
INSURER_TABLE = "f002"
PROVIDER_TABLE = "lpu"
RULE_TABLE = "q023"
TARIFF_TABLE = "tmu"
TERRITORY_TABLE = "ctd"
TREE_TABLE = "m002"
