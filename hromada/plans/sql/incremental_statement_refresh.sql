-- Kept current load by load, the table ends equal to the full rebuild.
{{fiscal_indicators}}
