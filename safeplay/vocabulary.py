"""Data values of the register that the jobs must match exactly.

Korean words here are values that the feeds carry; they are compared by
exact code points, never trimmed or normalised.
"""

# The 17 regions, in the order the dashboard lists them.
REGIONS = [
    "서울", "강원", "경기", "인천", "세종", "대전", "대구", "부산", "울산",
    "광주", "제주", "경북", "경남", "충북", "충남", "전북", "전남",
]

# Official long names that addresses may use instead of the short region name.
LONG_REGION_NAMES = {
    "경북": "경상북도",
    "경남": "경상남도",
    "전북": "전라북도",
    "전남": "전라남도",
    "충북": "충청북도",
    "충남": "충청남도",
}

# The dashboard's region filter never reaches its South Chungcheong branch,
# so in its actual results 충남 matches only the short name.
LITERAL_UNMATCHED_LONG_NAMES = {"충남"}

# Ownership, mandate and setting categories.
PRIVATE = "민간"
PUBLIC = "공공"
MANDATORY = "의무"
NON_MANDATORY = "비의무"
OUTDOOR = "실외"
INDOOR = "실내"

# Equipment rows whose type name starts with this word ("impact ...") are
# safety surfacing.
SURFACE_PREFIX = "충격"

# Surface material classes: a type name ending in the bracketed word gets
# that class; every other surfacing row is "other surfacing".
SURFACE_CLASSES = [
    ("(모래)", "모래"),
    ("(고무바닥재)", "고무바닥재"),
    ("(포설도포바닥재)", "포설도포바닥재"),
]
OTHER_SURFACE = "기타바닥재"

# Code-list groups of the register's code service.
CAUSE_CODES = "CID022"
OPERATION_CODES = "CID002"
PLACE_CODES = "CID001"

# The published accident table keeps causes whose code starts with this
# prefix (case-sensitive).
PUBLISHED_CAUSE_PREFIX = "R"

# Pass / fail values of an inspection verdict.
PASSED = "Y"
FAILED = "N"
