"""Output sinks: overwritten tables, merged tables, report files and data quality findings."""
