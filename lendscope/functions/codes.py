"""Code books of the yearly disclosure files, defined once as data.

Every table in the library decodes through these dictionaries; they become
literal Spark maps (constant-folded by Catalyst) or small DataFrames, never
row-at-a-time Python.
"""

from __future__ import annotations

# Two-digit state FIPS code to USPS postal code: the 50 states, DC and the
# five inhabited territories, in FIPS order (public Census/NIST standard).
STATE_FIPS_TO_POSTAL = {
    "01": "AL", "02": "AK", "04": "AZ", "05": "AR", "06": "CA", "08": "CO",
    "09": "CT", "10": "DE", "11": "DC", "12": "FL", "13": "GA", "15": "HI",
    "16": "ID", "17": "IL", "18": "IN", "19": "IA", "20": "KS", "21": "KY",
    "22": "LA", "23": "ME", "24": "MD", "25": "MA", "26": "MI", "27": "MN",
    "28": "MS", "29": "MO", "30": "MT", "31": "NE", "32": "NV", "33": "NH",
    "34": "NJ", "35": "NM", "36": "NY", "37": "NC", "38": "ND", "39": "OH",
    "40": "OK", "41": "OR", "42": "PA", "44": "RI", "45": "SC", "46": "SD",
    "47": "TN", "48": "TX", "49": "UT", "50": "VT", "51": "VA", "53": "WA",
    "54": "WV", "55": "WI", "56": "WY", "60": "AS", "66": "GU", "69": "MP",
    "72": "PR", "78": "VI",
}

# FIPS codes of the five territories; everything else in the map above is
# one of the 50 states or the District of Columbia.
TERRITORY_FIPS = ("60", "66", "69", "72", "78")

STATE_AND_DC_FIPS = tuple(k for k in STATE_FIPS_TO_POSTAL if k not in TERRITORY_FIPS)

# action_taken codes and their published labels.
ACTION_LABELS = {
    1: "Loan originated",
    2: "Application approved but not accepted",
    3: "Application denied by financial institution",
    4: "Application withdrawn by applicant",
    5: "File closed for incompleteness",
    6: "Loan purchased by the institution",
    7: "Preapproval request denied by financial institution",
    8: "Preapproval request approved but not accepted",
}

# applicant_race_1 codes and labels.
RACE_LABELS = {
    1: "American Indian or Alaska Native",
    2: "Asian",
    3: "Black or African American",
    4: "Native Hawaiian or Other Pacific Islander",
    5: "White",
    6: "Information not provided by applicant in mail, Internet, or telephone application",
    7: "Not applicable",
    8: "No co-applicant",
}

# applicant_ethnicity codes and labels.
ETHNICITY_LABELS = {
    1: "Hispanic or Latino",
    2: "Not Hispanic or Latino",
    3: "Information not provided by applicant in mail, Internet, or telephone application",
    4: "Not applicable",
    5: "No co-applicant",
}

# applicant_sex codes and labels.
SEX_LABELS = {
    1: "Male",
    2: "Female",
    3: "Information not provided by applicant in mail, Internet, or telephone application",
    4: "Not applicable",
    5: "No co-applicant",
}

# purchaser_type codes and labels.
PURCHASER_LABELS = {
    0: "Loan was not originated or was not sold in calendar year covered by register",
    1: "Fannie Mae (FNMA)",
    2: "Ginnie Mae (GNMA)",
    3: "Freddie Mac (FHLMC)",
    4: "Farmer Mac (FAMC)",
    5: "Private securitization",
    6: "Commercial bank, savings bank or savings association",
    7: "Life insurance company, credit union, mortgage bank, or finance company",
    8: "Affiliate institution",
    9: "Other type of purchaser",
}

# property_type codes and labels.
PROPERTY_LABELS = {
    1: "One-to-four family dwelling (other than manufactured housing)",
    2: "Manufactured housing",
    3: "Multifamily dwelling",
}

# loan_type codes and labels.
LOAN_TYPE_LABELS = {
    1: "Conventional",
    2: "FHA-insured",
    3: "VA-guaranteed",
    4: "FSA/RHS-guaranteed",
}

# agency_code codes and abbreviations.
AGENCY_ABBR = {1: "OCC", 2: "FRS", 3: "FDIC", 5: "NCUA", 7: "HUD", 9: "CFPB"}

CODE_BOOKS = {
    "action": ACTION_LABELS,
    "race": RACE_LABELS,
    "ethnicity": ETHNICITY_LABELS,
    "sex": SEX_LABELS,
    "purchaser": PURCHASER_LABELS,
    "property": PROPERTY_LABELS,
    "loan_type": LOAN_TYPE_LABELS,
    "agency": AGENCY_ABBR,
    "state": STATE_FIPS_TO_POSTAL,
}

# Outcome policies: which action codes count as approved and as denied.
# "decided" is the strict definition; "with_preapproval" adds preapproval
# decisions; "with_purchased" also counts purchased loans as approved.
POLICIES = {
    "decided": {"approved": (1, 2), "denied": (3,)},
    "with_preapproval": {"approved": (1, 2, 8), "denied": (3, 7)},
    "with_purchased": {"approved": (1, 2, 6, 8), "denied": (3, 7)},
}

# Demographic cohorts: the allowed codes per column; a missing column means
# any value (NULL included) is allowed.
COHORTS = {
    "rates": {"applicant_race_1": (1, 2, 3, 4, 5), "applicant_ethnicity": (1, 2)},
    "model": {"applicant_race_1": (1, 2, 3, 4, 5), "applicant_ethnicity": (1, 2), "applicant_sex": (1, 2)},
    "sex": {"applicant_sex": (1, 2, 4)},
    "race": {"applicant_race_1": (1, 2, 3, 4, 5, 7)},
    "ethnicity": {"applicant_ethnicity": (1, 2, 4)},
}

# Income cuts in thousands of dollars from the published income-band report:
# the lower bounds of bands 20, 30, ..., 100.
FIXED_INCOME_CUTS = (33, 43, 54, 64, 76, 90, 108, 134, 186)
