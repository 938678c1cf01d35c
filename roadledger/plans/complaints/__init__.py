"""Safety complaints: cleaning, data quality, component reports, defect trends and cases."""
