WITH active AS (
    SELECT *, count(*) OVER (PARTITION BY account_id, lead_source) AS same_source,
           CASE WHEN job_category = 'C-Suite' THEN 'executive'
                WHEN job_category IN ('Finance', 'Procurement', 'Supply Chain') THEN 'finance'
                WHEN job_category IN ('Operations', 'Facilities', 'Admin') THEN 'operations'
                WHEN job_category = 'IT' THEN 'it'
                WHEN job_category IN ('HR', 'Compliance') THEN 'people'
                WHEN job_category = 'Marketing' THEN 'marketing'
                WHEN job_category IN ('Nursing', 'School', 'Furniture') THEN 'vertical' END AS role
    FROM contacts
    WHERE status = 'Active' AND account_id IS NOT NULL
)
SELECT account_id, count(*) AS active_contact_count,
       count(coalesce(email, phone)) FILTER (do_not_contact IS NOT TRUE) / count(*) AS pct_contacts_can_contact,
       count(*) FILTER (role = 'executive') AS jobcat_executive_count,
       count(*) FILTER (role = 'finance') AS jobcat_finance_procurement_count,
       count(*) FILTER (role = 'operations') AS jobcat_operations_count,
       count(*) FILTER (role = 'it') AS jobcat_it_count,
       count(*) FILTER (role = 'people') AS jobcat_people_governance_count,
       count(*) FILTER (role = 'marketing') AS jobcat_marketing_count,
       count(*) FILTER (role = 'vertical') AS jobcat_vertical_role_count,
       count(*) FILTER (role IS NULL) AS jobcat_unknown_count,
       first(lead_source ORDER BY same_source DESC, lead_source) FILTER (lead_source IS NOT NULL)
           AS dominant_lead_source
FROM active
GROUP BY account_id
