"""Every job the library offers, by name, as a function of (spark, tables_dir)."""

from __future__ import annotations

from memberflow.plans import (audiences, chapters, contacts, dedupe, fulfilment, mailings, maintenance, renewals,
                              revenue)

JOBS = {
    "postal_renewal_segments": renewals.postal_renewal_segments,
    "renewable_memberships": renewals.renewable_memberships,
    "superseded_memberships": renewals.superseded_memberships,
    "surviving_membership": renewals.surviving_membership,
    "membership_date_envelope": renewals.membership_date_envelope,
    "inherited_membership_drift": renewals.inherited_membership_drift,
    "repair_inherited_memberships": renewals.repair_inherited_memberships,
    "last_payment_per_membership": renewals.last_payment_per_membership,
    "latest_membership_payment": renewals.latest_membership_payment,
    "email_renewal_outbox": renewals.email_renewal_outbox,
    "certification_renewal_outbox": renewals.certification_renewal_outbox,
    "reminder_run_counts": renewals.reminder_run_counts,
    "renewal_reminder_activities": renewals.renewal_reminder_activities,
    "contact_profile": contacts.contact_profile,
    "mailable_contacts": contacts.mailable_contacts,
    "emailable_contacts": contacts.emailable_contacts,
    "organization_contact": contacts.organization_contact,
    "employee_address_fallback": contacts.employee_address_fallback,
    "address_blocks": contacts.address_blocks,
    "chapter_directory": chapters.chapter_directory,
    "chapter_directory_violations": chapters.chapter_directory_violations,
    "chapter_members": chapters.chapter_members,
    "territory_addresses": chapters.territory_addresses,
    "chapter_cohort": chapters.chapter_cohort,
    "region_by_postal_prefix": chapters.region_by_postal_prefix,
    "chapter_list_distribution": chapters.chapter_list_distribution,
    "territory_membership_stats": chapters.territory_membership_stats,
    "chapter_onboarding_preview": chapters.chapter_onboarding_preview,
    "duplicate_memberships": chapters.duplicate_memberships,
    "cancel_duplicate_memberships": chapters.cancel_duplicate_memberships,
    "consolidate_membership_dates": chapters.consolidate_membership_dates,
    "register_chapter_option": chapters.register_chapter_option,
    "backfill_import_source": chapters.backfill_import_source,
    "tag_source_contacts": chapters.tag_source_contacts,
    "rename_chapter_labels": chapters.rename_chapter_labels,
    "chapter_list_codes": chapters.chapter_list_codes,
    "option_value_upsert": chapters.option_value_upsert,
    "member_chapter_attribution": chapters.member_chapter_attribution,
    "patrol_attribution": chapters.patrol_attribution,
    "inhouse_donation_queue": fulfilment.inhouse_donation_queue,
    "vendor_donation_queue": fulfilment.vendor_donation_queue,
    "inhouse_dues_queue": fulfilment.inhouse_dues_queue,
    "patrol_dues_queue": fulfilment.patrol_dues_queue,
    "vendor_dues_queue": fulfilment.vendor_dues_queue,
    "fulfilment_templates": fulfilment.fulfilment_templates,
    "donation_thankyou_letters": fulfilment.donation_thankyou_letters,
    "thankyou_letter_contents": fulfilment.thankyou_letter_contents,
    "thankyou_stamp": fulfilment.thankyou_stamp,
    "membership_welcome_letters": fulfilment.membership_welcome_letters,
    "membership_for_payment": fulfilment.membership_for_payment,
    "contribution_detail": fulfilment.contribution_detail,
    "short_type_labels": fulfilment.short_type_labels,
    "payment_region_normalization": fulfilment.payment_region_normalization,
    "gift_stock_report": fulfilment.gift_stock_report,
    "amount_level_lists": fulfilment.amount_level_lists,
    "reassignable_contributions": revenue.reassignable_contributions,
    "revenue_split": revenue.revenue_split,
    "reassign_chapter_revenue": revenue.reassign_chapter_revenue,
    "backfill_contribution_regions": revenue.backfill_contribution_regions,
    "unassigned_revenue_by_region": revenue.unassigned_revenue_by_region,
    "newsletter_audiences": audiences.newsletter_audiences,
    "never_member_donors": audiences.never_member_donors,
    "newsletter_mailing_list": audiences.newsletter_mailing_list,
    "merge_pair_validation": dedupe.merge_pair_validation,
    "merge_contact_map": dedupe.merge_contact_map,
    "merge_duplicate_contacts": dedupe.merge_duplicate_contacts,
    "move_emails": dedupe.move_emails,
    "merge_memberships": dedupe.merge_memberships,
    "postal_renewal_list": mailings.postal_renewal_list,
    "renewal_mailing_files": mailings.renewal_mailing_files,
    "contribution_snapshot": mailings.contribution_snapshot,
    "vendor_feed_columns": mailings.vendor_feed_columns,
    "donation_vendor_feed": mailings.donation_vendor_feed,
    "membership_vendor_feed": mailings.membership_vendor_feed,
    "pending_thanks_stream": mailings.pending_thanks_stream,
    "contribution_ingest_stream": mailings.contribution_ingest_stream,
    "merge_memberships_fixed": dedupe.merge_memberships_fixed,
    "duplicate_contact_groups": dedupe.duplicate_contact_groups,
    "rename_chapter_texts": maintenance.rename_chapter_texts,
    "recode_contact_sources": maintenance.recode_contact_sources,
    "orphan_reference_audit": maintenance.orphan_reference_audit,
    "ownerless_content_audit": maintenance.ownerless_content_audit,
    "chapter_revenue_statement": revenue.chapter_revenue_statement,
    "donor_retention_by_year": revenue.donor_retention_by_year,
    "onboard_chapter": maintenance.onboard_chapter,
    "rename_chapter": maintenance.rename_chapter,
    "group_size_report": maintenance.group_size_report,
    "export_tables": maintenance.export_tables,
    "import_tables": maintenance.import_tables,
}
