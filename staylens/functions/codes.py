"""Code sets and ranges used by the activity classification and reports.

These values define the regulated classification and must stay exactly as
published; they are listed in their natural order.
"""

from __future__ import annotations

# Principal diagnoses of severe burns: with case group 22Z03Z they grant the
# burns class instead of excluding the stay.  Exact codes, not prefixes.
BURN_DIAGNOSES = ("L5120", "T3131", "T3141", "T3151", "T316", "T317", "T318", "T319",
                  "T323", "T324", "T325", "T326", "T327", "T328", "T329")

# Case groups whose stays are excluded from every authorised-activity class.
EXCLUDED_CASE_GROUPS = ("15Z10E", "14Z08Z", "09Z02A", "09Z02B", "23Z03Z")

# Cancer diagnoses: half-open ranges [low, high) of ICD-10 codes in binary order.
CANCER_RANGES = (("C00", "C98"), ("D00", "D10"), ("D37", "D49"))

# Case-group roots (first five characters) of cardiac surgery.
CARDIAC_SURGERY_ROOTS = ("05C02", "05C03", "05C04", "05C05", "05C06", "05C07", "05C08", "05C09")

# Case-group roots of chemotherapy stays, radiotherapy stays and radiotherapy sessions.
CHEMOTHERAPY_STAY_ROOTS = ("17M05", "17M06")
RADIOTHERAPY_STAY_ROOTS = ("17K04", "17K05", "17K08", "17K09")
RADIOTHERAPY_SESSION_ROOTS = ("28Z10", "28Z11", "28Z18", "28Z19", "28Z20", "28Z21", "28Z22",
                              "28Z23", "28Z24", "28Z25")
# Principal diagnoses of a radiotherapy course.
RADIOTHERAPY_DIAGNOSES = ("Z5100", "Z5101")
# Case-group roots of dialysis outside the authorised-activity scope.
DIALYSIS_OUT_OF_SCOPE_ROOTS = ("28Z01", "28Z02", "28Z03")

# Unit authorisation types (first two characters of typaut1) reported in the
# unit supplement table.
SUPPLEMENT_UNIT_TYPES = ("01", "02", "03", "04", "06", "13", "14", "16", "18")

# Major category of grouping errors and of sessions.
CMD_ERROR = "90"
CMD_SESSIONS = "28"
# Tariff group that carries no tariff.
GHS_NONE = "9999"
