"""Column descriptions for the bronze, final and year tables, shown as column comments in the catalog."""

DESCRIPTIONS = {
    "cveid": "Id that the document gave itself, or 'none' if it gave none",
    "year": "Year folder of the source tree in which the document lay",
    "filename_string": "Year and id of the document, written as a file name",
    "extracted_cve_record": "The whole flat record as JSON, or the text null if extraction failed",
    "cve_id": "Id of the advisory, or 'none' if its document had none",
    "published_date": "When the advisory was first published, in UTC",
    "updated_date": "When the advisory was last changed, in UTC",
    "cisa_kev": "Whether the flaw is listed as known to be exploited",
    "cisa_kev_date": "Day on which the flaw was listed as exploited",
    "cvss_version": "Version of CVSS under which the flaw was scored",
    "base_score": "CVSS base score as stated, meant to lie from 0 to 10",
    "base_severity": "Severity word stated beside the base score",
    "attack_vector": "How close to the system an attacker has to be",
    "attack_complexity": "How much effort an attack needs to get past defences",
    "attack_requirements": "Whether an attack depends on how the system is deployed (CVSS 4.0)",
    "privileges_required": "Level of access that an attacker needs beforehand",
    "user_interaction": "Whether someone other than the attacker has to take part",
    "scope": "Whether an attack reaches beyond the vulnerable component (CVSS 3)",
    "confidentiality_impact": "How much of the vulnerable system's data can be disclosed",
    "integrity_impact": "How much of the vulnerable system's data can be altered",
    "availability_impact": "How far the vulnerable system can be put out of service",
    "sub_confidentiality_impact": "How much data of other systems can be disclosed (CVSS 4.0)",
    "sub_integrity_impact": "How much data of other systems can be altered (CVSS 4.0)",
    "sub_availability_impact": "How far other systems can be put out of service (CVSS 4.0)",
    "ssvc_timestamp": "When the enricher triaged the advisory, in UTC",
    "ssvc_exploitation": "State of exploitation at triage: none, poc or active",
    "ssvc_automatable": "Whether attacks can be carried out without a person",
    "ssvc_technical_impact": "Whether an attacker gains partial or total control",
    "ssvc_decision": "Urgency that follows from the triage: Track, Attend or Act",
    "impacted_vendor": "Who makes the affected products",
    "impacted_products": "Names of the affected products, in the order stated",
    "vulnerable_versions": "Version texts marked as affected, not aligned with the products",
    "cwe_number": "Id of the class of weakness, such as CWE-79",
    "cwe_description": "The class of weakness in words",
}
