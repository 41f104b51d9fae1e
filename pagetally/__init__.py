"""pagetally: Spark jobs for hourly web pageview logs.

Raw dump lines become typed page records; the records answer page-size
statistics, image-title counts, the most frequent title terms, the busiest
projects and the most-viewed page of each project, for the whole log or per
hourly dump, in batch or as a stream.
"""
