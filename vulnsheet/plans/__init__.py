"""Advisory tables, reports and analytics, as lazy DataFrame plans over the landed documents."""
