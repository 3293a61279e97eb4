"""Column expressions for dates, times and marketing KPIs."""
