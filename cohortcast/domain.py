"""Keys, codes and constants shared by all jobs."""

# A cohort is keyed by age, race and sex; a cell splits it by residence type and military family status.
COHORT = ["age", "race_ethn", "sex"]
CELL = [*COHORT, "gq_type", "mildep"]
# Labor force rates are keyed by age band instead of age.
WORK_GROUP = ["age_cat", "sex", "race_ethn"]

BASE_REGION = ["base_population_id", "region_id"]
SCENARIO_REGION = ["dem_id", "region_id"]
RUN_REGION = ["run_id", "region_id"]
RUN_REGION_YEAR = [*RUN_REGION, "yr"]
RATE_VERSION = ["rate_type", "rate_version"]
VERSION_YEAR = [*RATE_VERSION, "yr"]
RATE_KEY = [*VERSION_YEAR, *COHORT]

# Valid codes and their display names in reports.
RACES = {
    "B": "Black (NH)",
    "H": "Hispanic",
    "S": "Asian (NH)",
    "W": "White (NH)",
    "O": "Other (NH)",
}
SEXES = {"F": "Female", "M": "Male"}
# Households, then college, institutional, military and other group quarters.
RESIDENCE_TYPES = ["HHP", "COL", "INS", "MIL", "OTH"]
MILITARY_FAMILY_CODES = ["Y", "N"]
# Group quarters whose size is derived from the household population.
DERIVED_GQ_TYPES = ["INS", "OTH"]

# Domestic and foreign in- and out-migration.
MIGRATION_RATES = ["din", "dout", "fin", "fout"]
MIGRATION_FLOWS = ["mig_dout", "mig_fout", "mig_din", "mig_fin"]

# The top age is open-ended: it covers that age and over.
TOP_AGE = 101
# The range of years that a scenario may project.
FIRST_YEAR = 2011
LAST_YEAR = 2050
# Counts are computed as doubles, which lose integer precision beyond this limit.
MAX_PERSONS = 2**53
# The share of births that are male.
MALE_BIRTH_SHARE = 0.51
# Base year for incomes; real growth applies to later years.
GROWTH_BASE_YEAR = 2014
# Sentinel id meaning "no scenario".
PLACEHOLDER_ID = 0

# Maps non-wage income codes to their result columns.
UNEARNED_INCOME = {
    "intp": "interest",
    "oip": "other_income",
    "pap": "public_assistance",
    "retp": "retirement",
    "ssip": "supplemental_social_security",
    "ssp": "social_security",
}
NON_WAGE_INCOME = {**UNEARNED_INCOME, "semp": "selfemp_income"}
