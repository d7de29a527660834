SELECT * FROM impact_section
