SELECT * FROM deal_exports
