"""Column names and schemas shared by every job.

A page record is one line of an hourly pageview dump: how often one page of one
project was requested in that hour and how many bytes were sent.
"""

from pyspark.sql.types import LongType, StringType, StructField, StructType

FILE_NAME = "file_name"
VALUE = "value"
PROJECT = "project_code"
TITLE = "page_title"
HITS = "page_hits"
SIZE = "page_size"

RECORD_COLUMNS = [PROJECT, TITLE, HITS, SIZE]
LOADED_COLUMNS = [FILE_NAME, *RECORD_COLUMNS]

# Raw log lines: the dump each line came from and the line itself.
LINE_SCHEMA = StructType(
    [StructField(FILE_NAME, StringType(), False), StructField(VALUE, StringType(), False)]
)

# Typed page records, as held in the pageviews table.
RECORD_SCHEMA = StructType(
    [
        StructField(PROJECT, StringType()),
        StructField(TITLE, StringType()),
        StructField(HITS, LongType()),
        StructField(SIZE, LongType()),
    ]
)

# Typed records that keep the dump they were read from.
LOADED_SCHEMA = StructType([StructField(FILE_NAME, StringType()), *RECORD_SCHEMA.fields])

# The project whose rows count as "English" in the image question.
HOME_PROJECT = "en"
