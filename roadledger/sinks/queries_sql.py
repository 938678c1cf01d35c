"""DuckDB SQL equivalent of the CSV export round trip."""

from roadledger.plans.complaints.cleaning_sql import LANDED_COMPLAINT_COUNTS

EXPORTED_COMPLAINT_COUNTS = f"""
SELECT nullif(COLUMNS(* EXCLUDE (numComplaints, dateExtraction)), ''), numComplaints, dateExtraction
FROM ({LANDED_COMPLAINT_COUNTS})
"""
