"""Cleaning rules, stated as data.

Matching against these values is exact and case-sensitive, without trimming.
Sentinel lists differ by dataset on purpose; do not merge them.
"""

from __future__ import annotations

import math

# The five borough names used by the cleaned tables.
BOROUGHS = ["MANHATTAN", "BRONX", "BROOKLYN", "QUEENS", "STATEN ISLAND"]

# Patrol-borough codes and the borough each one lies in.
PATROL_BOROUGH_CODES = {
    "PBBX": "BRONX",
    "PBSI": "STATEN ISLAND",
    "PBMN": "MANHATTAN",
    "PBMS": "MANHATTAN",
    "PBBN": "BROOKLYN",
    "PBBS": "BROOKLYN",
    "PBQS": "QUEENS",
    "PBQN": "QUEENS",
}

# Stops also spell Staten Island short.
STOP_BOROUGH_CODES = {**PATROL_BOROUGH_CODES, "STATEN IS": "STATEN ISLAND"}

# The exploration path spells borough names in title case.
TITLE_BOROUGH_CODES = {
    "PBBX": "Bronx",
    "PBSI": "Staten Island",
    "PBMN": "Manhattan",
    "PBMS": "Manhattan",
    "PBBN": "Brooklyn",
    "PBBS": "Brooklyn",
    "PBQS": "Queens",
    "PBQN": "Queens",
}

# Text that stands for a missing value in stop records.
STOP_NULL_TOKENS = ["(null)", "NaN", "(", "NULL", "(nu", "#N/A"]

# Variant spellings of suspect race in stop records.
STOP_RACE_LABELS = {
    "ASIAN / PACIFIC ISLANDER": "ASIAN/PACIFIC ISLANDER",
    "ASIAN/PAC.ISL": "ASIAN/PACIFIC ISLANDER",
    "AMER IND": "AMERICAN INDIAN/ALASKAN NATIVE",
    "AMERICAN INDIAN/ALASKAN N": "AMERICAN INDIAN/ALASKAN NATIVE",
    "MIDDLE EASTERN/SOUTHWEST": "MIDDLE EASTERN/SOUTHWEST ASIAN",
}

# Year labels written with decimals; only 2017 is rewritten.
STOP_YEAR_LABELS = {"2017.00": "2017"}

# Text that stands for a missing value in shooting records.
SHOOTING_NULL_TOKENS = ["(null)", "Nan", "NONE", "nan", "U", "UNKNOWN"]

# Age-group codes in shooting records that are not age groups.
SHOOTING_BAD_AGE_GROUPS = ["224", "1020", "940", "1022"]

# Variant spelling of race in shooting records.
SHOOTING_RACE_LABELS = {"ASIAN / PACIFIC ISLANDER": "ASIAN/PACIFIC ISLANDER"}

# One-letter sex codes in shooting records.
SEX_LABELS = {"M": "MALE", "F": "FEMALE"}

# Use-of-force subject race labels that are conformed.
SUBJECT_RACE_LABELS = {
    "ASIAN": "ASIAN/PACIFIC ISLANDER",
    "AMER INDIAN": "AMERICAN INDIAN/ALASKAN NATIVE",
}

# Sentinel for an unknown subject gender.
SUBJECT_GENDER_UNKNOWN = "UNK"

# Age categories: left-closed [low, high) bins with label and display order.
AGE_CATEGORIES = [
    (0.0, 18.0, "<18", 1),
    (18.0, 25.0, "18-24", 2),
    (25.0, 45.0, "25-44", 3),
    (45.0, 65.0, "45-64", 4),
    (65.0, math.inf, "65+", 5),
]
AGE_UNKNOWN = ("Unknown", 6)

# Force-against-officer labels that count as weapons, and their shared label.
WEAPON_LABELS = ["Displayed Weapon", "Impact Weapon", "Cutting Instrument", "Firearm"]
WEAPONS = "Weapons"

# Complaint offense labels renamed onto analysed categories (source spelling kept).
OFFENSE_RENAMES = {
    "MURDER & NON-NEGL. MANSLAUGHTER": "MURDER",
    "GRAND LARCENY OF MOTOR VEHICLE": "GRAND LARCENY",
    "FELONY ASSAULT": "ASSAULT",
    "ASSAULT 3 & RELATED OFFENSES": "ASSAULT",
    "PROSTITUTION & RELATED OFFENSES": "PROSTITUTION",
    "UNLAWFUL POSS. WEAP. ON SCHOOL": "POSSESSION OF WEAPONS",
    "DANGEROUS WEAPONS": "POSSESSION OF WEAPONS",
    "FELONY SEX CRIMES": "SEX CRIMES",
    "HOMICIDE-NEGLIGENT,UNCLASSIFIE": "HOMICIDE",
    "HOMICIDE-NEGLIGENT-VEHICLE": "HOMICIDE",
    "KIDNAPPING & RELATED OFFENSES": "KIDNAPPING",
    "HARRASSMENT 2": "HARRASSMENT",
    "OFF. AGNST PUB ORD SENSBLTY &": "OFFENSES AGAINST PUBLIC ORDER/ADMINISTRATION",
}

# The fifteen offense categories analysed, tested after renaming.
OFFENSES_KEPT = [
    "RAPE",
    "GRAND LARCENY",
    "ASSAULT",
    "ROBBERY",
    "POSSESSION OF WEAPONS",
    "MURDER",
    "BURGLARY",
    "SEX CRIMES",
    "DANGEROUS DRUGS",
    "KIDNAPPING",
    "PROSTITUTION",
    "HARRASSMENT",
    "HOMICIDE",
    "OFFENSES RELATED TO CHILDREN",
    "OFFENSES AGAINST PUBLIC ORDER/ADMINISTRATION",
]

# Offense text that marks a missing offense, and the description given to it.
COMPLAINT_NULL_TEXT = "(null)"
COMPLAINT_NULL_PD_DESC = "Murder"

# Allowed complaint demographic values; anything else becomes UNKNOWN.
COMPLAINT_AGE_GROUPS = ["<18", "18-24", "25-44", "45-64", "65+"]
COMPLAINT_RACES = [
    "BLACK",
    "WHITE HISPANIC",
    "WHITE",
    "BLACK HISPANIC",
    "ASIAN / PACIFIC ISLANDER",
    "AMERICAN INDIAN/ALASKAN NATIVE",
]
COMPLAINT_SEXES = ["M", "F"]
UNKNOWN = "UNKNOWN"

# Precinct number ranges [low, high) and the borough that holds them.
PRECINCT_RANGES = [
    (1, 35, "MANHATTAN"),
    (40, 53, "BRONX"),
    (60, 95, "BROOKLYN"),
    (100, 116, "QUEENS"),
    (120, 124, "STATEN ISLAND"),
]

# Years a complaint date may have (the range pandas timestamps can hold).
COMPLAINT_YEAR_RANGE = (1678, 2261)

# Field texts a pandas CSV reader treats as missing, as used by the exploration path.
EXPLORE_NA_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-nan", "#N/A", "<NA>"]

# Field texts that the complaint CSV reader turns into NULL.
CSV_NA_TOKENS = ["", "NA", "N/A", "NULL", "null", "None", "NaN", "nan", "#N/A"]

# Missing-looking text in exploration stops.
EXPLORE_STOP_NULL_TOKENS = ["(null)", "NaN"]

# Substrings that make a value look missing, matched ignoring case.
NULL_LIKE_PATTERN = "(?i)(none|null|nan)"
